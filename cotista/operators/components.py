"""Find connected components by alternating large-star and small-star contractions.

Implements the algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
It takes at most O(log^2 n) iterations regardless of graph diameter, and the edge count never grows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.operators.joins import lookup_join
from cotista.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


def contract_edges(edges_df: DataFrame) -> DataFrame:
    """Reduce each partition's edges to one row per node, before any materialization or shuffle.

    ``edges_df`` has ``left_id``, ``right_id``, ``left_copies`` and ``right_copies``. The result has
    ``id``, ``partners`` (the total copies of its neighbours in that partition) and its union-find
    ``root``. The edges from ids to roots have the same connected components as the input.
    """
    id_type = dict(edges_df.dtypes)["left_id"]
    pairs_df = edges_df.select("left_id", "right_id", "left_copies", "right_copies")
    return pairs_df.mapInArrow(
        _contract_partition, f"id {id_type}, partners bigint, root {id_type}"
    )


def connected_components(
    edges_df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's smallest node.

    The smallest nodes themselves are omitted. ``edges_df`` is read several times, so it should be
    materialized.
    """
    oriented_df = edges_df.select(
        F.greatest(left_col, right_col).alias("node"),
        F.least(left_col, right_col).alias("neighbour"),
    )
    graph_df = oriented_df.filter(F.col("node") != F.col("neighbour"))
    while True:
        graph_df = materialize(_small_star(_large_star(graph_df)))
        if _is_star_forest(graph_df):
            return graph_df.withColumnRenamed("neighbour", "component")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partners, parents = Counter(), {}

    def find_root(node: Hashable) -> Hashable:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for batch in batches:
        for left, right, left_copies, right_copies in zip(*batch.to_pydict().values()):
            partners[left] += right_copies
            partners[right] += left_copies
            min_root, max_root = sorted((find_root(left), find_root(right)))
            parents[max_root] = min_root
    if partners:
        ids, roots = (
            pa.array(nodes, batch[0].type)
            for nodes in (partners, map(find_root, partners))
        )
        yield pa.record_batch(
            {"id": ids, "partners": list(partners.values()), "root": roots}
        )


def _large_star(graph_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(graph_df).withColumnRenamed(
        "node", "neighbour"
    )
    joined_df = lookup_join(graph_df, {"neighbour": min_neighbours_df})
    return joined_df.select(
        "node", F.coalesce("lowest", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(graph_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = F.col("neighbour") == F.col("lowest")
    edges_df = graph_df.join(_find_min_neighbours(graph_df), "node").select(
        F.when(is_min_neighbour, F.col("node"))
        .otherwise(F.col("neighbour"))
        .alias("node"),
        F.col("lowest").alias("neighbour"),
    )
    return edges_df.distinct()


def _find_min_neighbours(graph_df: DataFrame) -> DataFrame:
    return graph_df.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _is_star_forest(graph_df: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree 1."""
    endpoints_df = graph_df.select(
        F.posexplode(F.array("node", "neighbour")).alias("end", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("edges"), F.min("end").alias("first_end")
    )
    return degrees_df.filter("first_end = 0 AND edges > 1").isEmpty()
