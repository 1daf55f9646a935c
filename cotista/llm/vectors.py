"""What the vector searches share: usable vectors, tiles of bounded size and the final ranking."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cotista.llm.arrays import flatten

TileSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]
"""From a tile's entries and queries to each query's best ids and their scores."""


@dataclass(frozen=True)
class Tiling:
    """A task holds one shard of the vectors and one block of the queries, of about these sizes."""

    shard_rows: int = 16_384
    block_rows: int = 8_192

    def shards(self, vectors: int) -> int:
        return max(1, -(-vectors // self.shard_rows))

    def blocks(self, queries: int) -> int:
        return max(1, -(-queries // self.block_rows))


def is_finite(vector: Column | str) -> Column:
    """Whether the vector has components and all of them are finite numbers."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return (F.size(vector) > 0) & finite


def squared_length(vector: Column | str) -> Column:
    return F.aggregate(
        vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )


def distinct_queries(queries: DataFrame) -> DataFrame:
    """One row per ``query_id``; an id with several vectors asks with the lowest of them."""
    by_id = queries.groupBy(F.col("vec_id").alias("query_id"))
    return by_id.agg(F.min("vector").alias("vector"))


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """How many vectors there are, and how many components the longest has."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count, width or 0


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros or cut to ``width`` components."""
    components, lengths = flatten(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix[:, :width]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their ids, highest first, ties to the smaller id."""
    if len(scores) > k:
        contending = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[contending], scores[contending]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def map_tiles(
    entries: DataFrame,
    requests: DataFrame,
    blocks: int | None,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each shard's entries together with each block of its requests.

    Both tables have a ``shard``; a query has one request for each shard that it has to search.
    Without a number of ``blocks``, both have a column of that name with one value per shard.
    """
    count = F.col("blocks").cast("int") if blocks is None else F.lit(blocks)

    def tiled(rows: DataFrame, block: Column) -> GroupedData:
        tile = {"shard": F.col("shard").cast("int"), "block": block}
        return rows.withColumns(tile).drop("blocks").groupBy(*tile)

    left = tiled(entries, F.explode(F.sequence(F.lit(0), count - 1)))
    right = tiled(requests, F.pmod(F.hash("query_id"), count))
    return left.cogroup(right).applyInArrow(function, schema)


def search_tiles(
    entries: DataFrame,
    requests: DataFrame,
    blocks: int | None,
    search: TileSearch,
    k: int,
    score_type: str,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's best ``k`` over all tiles.

    Only ``k`` rows per query leave a tile of :func:`map_tiles`, however many vectors are alike.
    """

    def search_tile(tile_entries: pa.Table, queries: pa.Table) -> pa.Table:
        found = list(search(tile_entries, queries)) if tile_entries and queries else []
        query_ids = queries["query_id"].to_numpy()[: len(found)]
        none = np.empty(0, np.int64), np.empty(
            0, np.int64 if score_type == "long" else float
        )
        ids, scores = map(np.concatenate, zip(none, *found))
        askers = np.repeat(
            query_ids, np.array([len(some) for some, _ in found], np.int64)
        )
        return pa.table({"query_id": askers, "vec_id": ids, "score": scores})

    schema = f"query_id long, vec_id long, score {score_type}"
    found = map_tiles(entries, requests, blocks, search_tile, schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
