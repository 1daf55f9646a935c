"""Approximate nearest neighbour search by cosine similarity with an inverted multi-index.

The two halves of each unit vector are quantised separately, so two small codebooks define a fine
grid of cells. A query probes cells in ascending order of the summed distance to their two
centroids, using a heap to avoid sorting the whole grid. Candidates from the probed cells are then
reranked by exact cosine similarity. See Babenko and Lempitsky, "The Inverted Multi-Index" (2012).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.llm import vectors
from cotista.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten,
    parent_indices,
    concat_ranges,
)
from cotista.llm.fitting import bounded_sample
from cotista.llm.vectors import TilingConfig
from cotista.runtime import materialize, get_shuffle_partitions

_ENTRIES_PER_CELL = 8
_KMEANS_ITERATIONS = 12
_CALIBRATION_QUERIES = 400
_QUERIES_PER_BATCH = 64


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each vector half. Cell ``i * len(second) + j`` pairs centroids ``i``, ``j``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances from each half to its centroids, up to a per-vector constant."""
        split = self.first.shape[1]
        return _centroid_distances(
            unit_vectors[:, :split], self.first
        ), _centroid_distances(unit_vectors[:, split:], self.second)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self.distances(unit_vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index that assigns each valid vector to a cell."""

    entries: DataFrame
    """Materialized DataFrame of ``vec_id``, ``vector``, ``cell`` and a per-row ``salt``."""
    codebooks: Codebooks
    cell_sizes: np.ndarray
    visit_share: float
    """Fraction of the entries that a query reranks to reach the target recall."""

    def search(
        self, queries: DataFrame, k: int, tiling: TilingConfig = TilingConfig()
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The result has ``query_id``, ``rank``, ``vec_id`` and the exact cosine ``score``. Ties are
        broken by the smaller id, self-matches are excluded, and queries are deduplicated by id.
        Queries that :func:`build_multi_index` would reject as invalid produce no rows.
        """
        if k < 1:
            raise ValueError("k must be positive")
        codebooks = self.codebooks
        layout = _ShardLayout(self.cell_sizes, tiling)
        min_candidates = max(k + 1, math.ceil(self.visit_share * self.cell_sizes.sum()))

        def assign_shards(cells: pa.Array, salts: pa.Array) -> pa.Array:
            return pa.array(
                layout.shards_of_entries(cells.to_numpy(), salts.to_numpy())
            )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERIES_PER_BATCH):
                    chunk = batch.slice(start, _QUERIES_PER_BATCH)
                    yield _build_probe_requests(
                        chunk, codebooks, layout, min_candidates
                    )

        valid_queries = _filter_valid_vectors(queries)
        num_queries = valid_queries.count()
        # Queries are small but expensive to route, so don't let Spark coalesce partitions by size.
        num_partitions = min(
            get_shuffle_partitions(queries.sparkSession),
            1 + num_queries // _QUERIES_PER_BATCH,
        )
        schema = "query_id long, vector array<double>, shard long, cells array<int>"
        unique_queries = vectors.deduplicate_queries(
            valid_queries.repartition(num_partitions, "vec_id")
        )
        entries = self.entries.withColumn(
            "shard", F.arrow_udf(assign_shards, "long")("cell", "salt")
        )
        return vectors.search_tiles(
            entries.drop("salt"),
            unique_queries.mapInArrow(route_queries, schema),
            tiling.blocks(num_queries),
            lambda shard, block: _rerank(shard, block, codebooks.width, k),
            k,
            "double",
        )


def build_multi_index(
    embeddings: DataFrame,
    recall: float = 0.98,
    recall_at: int = 10,
    max_sample: int = 16_384,
    max_centroids: int = 256,
) -> MultiIndex:
    """Build an index from the ``vec_id`` and ``embedding`` columns; other columns are ignored.

    The codebooks are fitted on at most ``max_sample`` vectors. A brute-force search of the same
    sample calibrates how many entries a query must probe to reach the target ``recall`` on its
    ``recall_at`` nearest neighbours.

    Rows are dropped if the id is null, or if the vector is null, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded, and duplicate rows are each indexed. Empty input
    produces an index that returns no results.
    """
    valid_df = _filter_valid_vectors(embeddings)
    num_vectors, dim = vectors.get_count_and_dimension(valid_df)
    sample = _unit_vectors(
        bounded_sample(valid_df, max_sample, num_vectors).toArrow()["vector"], dim
    )
    num_centroids = min(max_centroids, math.isqrt(num_vectors // _ENTRIES_PER_CELL) + 1)
    halves = sample[:, : dim // 2], sample[:, dim // 2 :]
    codebooks = Codebooks(*(_fit_kmeans(half, num_centroids) for half in halves))

    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_unit_vectors(batch, dim)), pa.int32())

    salt = F.xxhash64(F.monotonically_increasing_id())
    cell = F.arrow_udf(assign_cells, "int")("vector")
    entries = materialize(valid_df.withColumns({"cell": cell, "salt": salt}))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    probe_fraction = _calibrate_probe_fraction(sample, codebooks, recall, recall_at)
    return MultiIndex(entries, codebooks, cell_sizes, probe_fraction)


def nearest_cells(first_dists: np.ndarray, second_dists: np.ndarray) -> Iterator[int]:
    """Lazily yield all cell ids in ascending order of their summed centroid distances."""
    rows = np.argsort(first_dists)
    columns = np.argsort(second_dists)
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    row_starts = (rows * len(columns)).tolist()
    columns = columns.tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield row_starts[i] + columns[j]
        if j + 1 < len(column_dists):
            heapq.heappush(frontier, (row_dists[i] + column_dists[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(row_dists):
            heapq.heappush(frontier, (row_dists[i + 1] + column_dists[0], i + 1, 0))


class _ShardLayout:
    """Range-partitions entries by cell into equal shards, so a skewed cell spans several shards."""

    def __init__(self, cell_sizes: np.ndarray, tiling: TilingConfig):
        self.sizes = cell_sizes
        self._bounds = lengths_to_offsets(cell_sizes)
        num_entries = int(cell_sizes.sum())
        self._shard_rows = max(1, -(-num_entries // tiling.shards(num_entries)))

    def shards_of_entries(self, cells: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return (self._bounds[cells] + salts % self.sizes[cells]) // self._shard_rows

    def shards_of_cells(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of the (shard, cell) pairs covering the given non-empty cells."""
        first_shards = self._bounds[cells] // self._shard_rows
        shard_counts = (
            (self._bounds[cells + 1] - 1) // self._shard_rows - first_shards + 1
        )
        return concat_ranges(first_shards, shard_counts), np.repeat(cells, shard_counts)


def _build_probe_requests(
    queries: pa.RecordBatch,
    codebooks: Codebooks,
    layout: _ShardLayout,
    min_candidates: int,
) -> pa.RecordBatch:
    """Return one row per query and shard, listing the cells to probe in that shard.

    Each query selects its nearest cells until they contain ``min_candidates`` entries in total.
    """
    cell_sizes, routes = layout.sizes.tolist(), []
    for distances in zip(
        *codebooks.distances(_unit_vectors(queries["vector"], codebooks.width))
    ):
        probed_cells, remaining = [], min_candidates
        for cell in nearest_cells(*distances):
            if cell_sizes[cell]:
                probed_cells.append(cell)
                remaining -= cell_sizes[cell]
                if remaining <= 0:
                    break
        shards, cells = layout.shards_of_cells(
            np.sort(np.array(probed_cells, np.int32))
        )
        routes.append((*np.unique(shards, return_counts=True), cells))
    shards, lengths, cells = map(np.concatenate, zip(*routes))
    requests = queries.take(parent_indices([len(route[0]) for route in routes]))
    requests = requests.append_column("shard", pa.array(shards))
    return requests.append_column("cells", to_list_array(cells, lengths))


def _rerank(
    shard: pa.Table, requests: pa.Table, dim: int, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shard = shard.sort_by("cell")
    ids = shard["vec_id"].to_numpy()
    cells = shard["cell"].to_numpy()
    matrix = vectors.as_matrix(shard["vector"], dim)
    norms = _norms(shard["vector"])
    for query_id, query, query_norm, probed_cells in zip(
        requests["query_id"].to_numpy(),
        vectors.as_matrix(requests["vector"], dim),
        _norms(requests["vector"]),
        requests["cells"],
    ):
        starts = np.searchsorted(cells, probed_cells.values)
        indices = concat_ranges(
            starts, np.searchsorted(cells, probed_cells.values, side="right") - starts
        )
        indices = indices[ids[indices] != query_id]
        cosines = np.einsum("ij,j->i", matrix[indices], query) / (
            norms[indices] * query_norm
        )
        yield vectors.select_top_k(ids[indices], cosines, k)


def _calibrate_probe_fraction(
    sample: np.ndarray, codebooks: Codebooks, recall: float, k: int
) -> float:
    """Estimate the fraction of entries to probe to reach the target recall@k on the sample."""
    if len(sample) <= k + 1 or recall >= 1:
        return 1.0
    cells = codebooks.cells(sample)
    queries = sample[:_CALIBRATION_QUERIES]
    rows, columns = np.divmod(cells, len(codebooks.second))
    fractions = []
    for query_index, (first_dists, second_dists) in enumerate(
        zip(*codebooks.distances(queries))
    ):
        cosines = sample @ sample[query_index]
        cosines[query_index] = -np.inf
        distances = first_dists[rows] + second_dists[columns]
        neighbours = np.argpartition(cosines, -k)[-k:]
        fractions.append(
            ((distances < distances[neighbours, None]).sum(axis=1) + 1) / len(sample)
        )
    return float(np.quantile(fractions, recall, method="higher"))


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first points, which arrive in hash order."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _centroid_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        np.divide(sums, counts[:, None], out=centroids, where=counts[:, None] > 0)
    return centroids


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _norms(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    components, lengths = flatten(column)
    return np.sqrt(np.bincount(parent_indices(lengths), components**2, len(lengths)))


def _unit_vectors(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return vectors.as_matrix(column, dim) / _norms(column)[:, None]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    vectors_df = df.select(F.col("vec_id").cast("long"), vector).filter(
        "vec_id IS NOT NULL"
    )
    # A null or non-finite component makes the squared norm null or non-finite too.
    limits = np.finfo(float)
    return vectors_df.filter(
        vectors.squared_length("vector").between(float(limits.tiny), float(limits.max))
    )
