"""Exact top-k search by inner product over a vector-approximation file.

A vector is approximated by the cell of a grid that it lies in, at one byte per component.

1. *Scan.* Each query is compared with all cells, shard by shard, which bounds every score from both
   sides. No exact vector is read or shuffled for this.
2. *Rule out.* A query's k-th best lowest bound over all shards is a score that it is assured of.
   It returns only to the shards in which some vector may reach that score.
3. *Read.* There, exact vectors are read in the order of their bounds, most promising first, until
   no unread one can reach the k-th result.

With the negated inner product as the distance, this is the search of Weber, Schek and Blott, "A
Quantitative Analysis and Performance Study for Similarity-Search Methods in High-Dimensional
Spaces" (1998).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cotista.llm import vectors
from cotista.llm.fitting import bounded_sample
from cotista.llm.vectors import Tiling
from cotista.runtime import materialize

_QUERIES_PER_SCAN = 64
# Widens the bounds by far more than rounding can move a sum of doubles.
_SLACK = 1e-12


def exact_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    bits: int = 6,
    tiling: Tiling = Tiling(),
    max_sample: int = 8_192,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` inner products.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact
    integers if both hold integers, and doubles otherwise. Ties go to the smaller id, and a query
    never finds its own id. The grid has ``bits`` bits per component. It is placed by at most
    ``max_sample`` vectors, which affects how many are read but never the result.

    Rows take no part if the id is null, or if the vector is null, empty, has a null or non-finite
    component, or is too long for its square to fit the score's type. Missing trailing components
    count as 0. Repeated candidates are each found; a repeated query id is answered once. An empty
    table on either side gives no rows.
    """
    if k < 1 or max_sample < 1 or not 1 <= bits <= 8:
        raise ValueError("k and max_sample must be positive, and bits between 1 and 8")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (candidates, queries)
    )
    number = (
        "long"
        if all(isinstance(kind, IntegralType) for kind in element_types)
        else "double"
    )
    usable = _usable(candidates, number)
    count, width = vectors.count_and_width(usable)
    sample = bounded_sample(usable, max_sample, count).toArrow()["vector"]
    grid = fit_grid(vectors.as_matrix(sample, width), bits)
    shards = tiling.shards(count)
    entries = materialize(_approximated(usable, grid, shards))
    asking = materialize(vectors.distinct_queries(_usable(queries, number)))
    prospects = materialize(
        _scan(entries.drop("vector"), asking, grid, shards, tiling, k)
    )
    visits = materialize(_worth_reading(prospects, k).join(asking, "query_id"))

    def read(
        shard: pa.Table, block: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        exact, asked = (
            vectors.as_matrix(side["vector"], width) for side in (shard, block)
        )
        query_ids = block["query_id"].to_numpy()
        assured = block["assured"].to_numpy()
        return _file_of(shard, grid).search(
            query_ids, asked, assured, k, exact.__getitem__
        )

    blocks = F.ceil(F.count("*") / tiling.block_rows).alias("blocks")
    loads = materialize(visits.groupBy("shard").agg(blocks))
    visited = entries.join(loads, "shard")
    visitors = visits.join(loads, "shard")
    return vectors.search_tiles(visited, visitors, None, read, k, number)


@dataclass(frozen=True)
class Grid:
    """A column of ascending marks per dimension; the first and the last are infinite."""

    marks: np.ndarray

    @property
    def width(self) -> int:
        return self.marks.shape[1]

    def approximate(self, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cell, and its reach: the largest magnitude of its components."""
        cells = np.empty(exact.shape, np.uint8)
        for axis, marks in enumerate(self.marks.T):
            cells[:, axis] = np.searchsorted(marks[1:-1], exact[:, axis], side="right")
        return cells, np.abs(exact).max(axis=1, initial=0).astype(float)


def fit_grid(sample: np.ndarray, bits: int) -> Grid:
    """A grid whose slices of each dimension hold equally many vectors of the sample."""
    if not sample.size:
        marks = np.zeros((2, sample.shape[1]))
    else:
        shares = np.linspace(0, 1, 2**bits + 1)
        marks = np.quantile(sample, shares, axis=0, method="nearest").astype(float)
    marks[0], marks[-1] = -np.inf, np.inf
    return Grid(marks)


@dataclass(frozen=True)
class ApproximationFile:
    """The cells of some vectors, each cut to its reach, so that an outlier blurs only itself."""

    grid: Grid
    ids: np.ndarray
    cells: np.ndarray
    reaches: np.ndarray

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the lowest and the highest score that each vector's cell allows."""
        marks = self.grid.marks
        axes = np.arange(self.grid.width)
        reaches = self.reaches[:, None]
        low = np.maximum(marks[:-1][self.cells, axes], -reaches)
        high = np.minimum(marks[1:][self.cells, axes], reaches)
        centres = ((high + low) / 2).T
        radii = ((high - low) / 2 + _SLACK * reaches).T
        del low, high
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            some = queries[start : start + _QUERIES_PER_SCAN].astype(float)
            for middle, spread in zip(some @ centres, np.abs(some) @ radii):
                yield middle - spread, middle + spread

    def prospects(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, float]]:
        """For each query, the ``k`` best lowest bounds of the other ids, and the highest of all."""
        for query_id, (lowest, highest) in zip(query_ids, self.bounds(queries)):
            others = self.ids != query_id
            floors = lowest[others]
            if len(floors) > k:
                floors = np.partition(floors, -k)[-k:].copy()
            yield floors, highest.max(where=others, initial=-np.inf)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        assured: np.ndarray,
        k: int,
        read: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each query's best ids and scores, of the vectors that may reach its ``assured`` score.

        ``read`` fetches the exact vectors at some places.
        """
        asking = zip(query_ids, queries, assured, self.bounds(queries))
        for query_id, query, least, (_, highest) in asking:
            unread = np.flatnonzero((highest >= least) & (self.ids != query_id))
            unread = unread[np.argsort(-highest[unread])]
            ids = self.ids[:0]
            scores = np.empty(0, queries.dtype)
            step = k
            while len(unread) and (len(ids) < k or highest[unread[0]] >= scores[-1]):
                places = unread[:step]
                unread = unread[step:]
                step = 2 * step
                exact_scores = np.einsum("ij,j->i", read(places), query)
                ids = np.append(ids, self.ids[places])
                scores = np.append(scores, exact_scores)
                ids, scores = vectors.best(ids, scores, k)
            yield ids, scores


def _approximated(usable: DataFrame, grid: Grid, shards: int) -> DataFrame:
    """Each vector with its ``shard``, its ``cell`` as bytes and its ``reach``."""

    def approximate(batch: pa.Array) -> pa.Array:
        cells, reaches = grid.approximate(vectors.as_matrix(batch, grid.width))
        as_bytes = pa.array(map(np.ndarray.tobytes, cells), pa.binary())
        return pa.StructArray.from_arrays([as_bytes, reaches], ["cell", "reach"])

    found = F.arrow_udf(approximate, "struct<cell: binary, reach: double>")("vector")
    # Rows are dealt by their place, so that even identical ones spread over all shards.
    shard = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards))
    placed = usable.withColumns({"shard": shard, "found": found})
    return placed.select("shard", "vec_id", "found.*", "vector")


def _file_of(shard: pa.Table, grid: Grid) -> ApproximationFile:
    cells = np.frombuffer(b"".join(shard["cell"].to_pylist()), np.uint8)
    ids = shard["vec_id"].to_numpy()
    reaches = shard["reach"].to_numpy()
    return ApproximationFile(grid, ids, cells.reshape(len(ids), grid.width), reaches)


def _scan(
    approximations: DataFrame,
    asking: DataFrame,
    grid: Grid,
    shards: int,
    tiling: Tiling,
    k: int,
) -> DataFrame:
    """Per query and shard: the ``floors`` of its ``k`` surest scores, and the top ``ceiling``."""

    def scan(shard: pa.Table, block: pa.Table) -> pa.Table:
        asked = vectors.as_matrix(block["vector"], grid.width)
        found = list(
            _file_of(shard, grid).prospects(block["query_id"].to_numpy(), asked, k)
        )
        floors = pa.array([floors for floors, _ in found], pa.list_(pa.float64()))
        ceilings = pa.array([ceiling for _, ceiling in found], pa.float64())
        rows = block.select(["query_id", "shard"])
        return rows.append_column("floors", floors).append_column("ceiling", ceilings)

    requests = asking.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    schema = "query_id long, shard int, floors array<double>, ceiling double"
    return vectors.map_tiles(
        approximations, requests, tiling.blocks(asking.count()), scan, schema
    )


def _worth_reading(prospects: DataFrame, k: int) -> DataFrame:
    """Each query's ``assured`` score, with the shards in which a vector may reach it."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("floor")))
    floors = prospects.select("query_id", F.explode("floors").alias("floor"))
    kth = floors.withColumn("rank", rank).filter(F.col("rank") == k)
    assured = F.coalesce("floor", F.lit(float("-inf"))).alias("assured")
    compared = prospects.join(kth, "query_id", "left").filter(
        F.col("ceiling") >= assured
    )
    return compared.select("query_id", "shard", assured)


def _usable(df: DataFrame, number: str) -> DataFrame:
    vector = F.col("embedding").cast(f"array<{number}>").alias("vector")
    rows = df.select(F.col("vec_id").cast("long"), vector).filter("vec_id IS NOT NULL")
    # The square is null or not below the limit if any component is null or not finite.
    fits = vectors.squared_length("vector") < (
        2.0**63 if number == "long" else float("inf")
    )
    return rows.filter((F.size("vector") > 0) & fits)
