"""Exact Jaccard self-join on word shingles, and near-duplicate clustering of the matches.

1. *Prefilter.* Shingle frequencies are counted over all documents for a fixed range of the hash
   space. A set with more unique shingles in that range than the threshold allows can't match any
   other set, which prunes most documents.
2. *Rank.* The remaining sets are deduplicated. Their shingles are sorted by ascending frequency,
   which keeps common passages out of the prefixes used for prefix filtering.
3. *Partition.* Each shingle is assigned to the cell of the first set that contains it, and each set
   is replicated to the cells of its prefix. Large cells are split into blocks, and each task joins
   one pair of blocks (a tile).
4. *Join.* :mod:`~cotista.llm.set_skipping` reduces each tile to link counts and a spanning forest,
   and the forests are merged into connected components. In a large cluster of near duplicates, the
   sets close to the centroid are known to form a clique, so they need no tile of their own.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.llm.arrays import to_list_array
from cotista.llm.set_skipping import join_tile
from cotista.llm.shingles import shingle_sets
from cotista.llm.words import map_texts
from cotista.operators.components import connected_components
from cotista.operators.joins import lookup_join
from cotista.runtime import materialize, releasing_shuffles, get_shuffle_partitions

# Fraction of the hash space that the prefilter covers, as a multiple of (1 - threshold).
_PREFILTER_MARGIN = Fraction(3, 2)
# Minimum shingle count charged per set when sizing blocks. This also caps the sets per block.
_MIN_SET_LOAD = 512
# A shingle is common if it has more than 1/N of the postings, so fewer than N shingles are common.
_COMMON_SHINGLES = 200_000

LinkFinder = Callable[[DataFrame, Fraction, int], DataFrame]


def jaccard_join(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, block_shingles: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Two rows are linked if the Jaccard similarity of their ``n``-word shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the row's connected component, and
    ``n_links`` is the number of rows it links to. Each task holds two blocks of about
    ``block_shingles`` shingles. Cost is linear in the size of a cluster of lightly edited copies;
    only members that might not match all the others are compared with the whole cluster.

    ``docs`` requires ``doc_id`` and ``text``; other columns are ignored. Texts are not truncated. A
    null or empty text has no shingles and no links. Duplicate rows and rows with a null id are
    linked like any others, and a component with only null ids has a null ``component_id``.
    """
    return _assign_components(
        docs, n, threshold, block_shingles, _find_all_links
    ).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "key.doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, block_shingles: int = 500_000
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, with all columns.

    Ties between rows with the same id and text are broken by the smallest row hash. Rows without
    words have no links, so they are all kept. Link counts aren't needed here, so the cost is linear
    in cluster size even for very large clusters of near duplicates.
    """
    linked = _assign_components(
        docs, n, threshold, block_shingles, _find_spanning_links
    ).filter("links > 0")
    key_counts = linked.groupBy(
        "key", (F.col("key") == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT stays OR count > 1"))
    tied_keys = materialize(duplicate_keys.filter("stays"))
    rows = docs.select(_row_key(), F.struct("*").alias("row"))
    min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    deduplicated = (
        rows.join(tied_keys, "key", "left_semi").groupBy("key").agg(min_hash_row)
    )
    return (
        rows.join(duplicate_keys, "key", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame,
    n: int,
    threshold: float,
    block_shingles: int,
    find_links: LinkFinder,
) -> DataFrame:
    """Return each row's ``key``, ``size``, ``links`` and the ``first`` key of its component.

    ``links`` and ``first`` are null for rows pruned by the prefilter.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(_row_key(), "text")
    with releasing_shuffles(docs.sparkSession):
        sketches = materialize(_compute_sketches(texts, n, exact_threshold))
        sets = materialize(_prefilter_candidate_sets(sketches, exact_threshold))
        ranked = materialize(
            _rank_tokens_by_frequency(
                materialize(_with_tokens(sets, texts, n)), exact_threshold
            )
        )
        components = materialize(
            _summarize_components(
                sets, find_links(ranked, exact_threshold, block_shingles)
            )
        )
    return lookup_join(sketches.select("key", "size", "digest"), {"digest": components})


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _min_key() -> Column:
    """Return the smallest key in the group, ordering null ids last."""
    return F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap that a set of ``size`` shingles needs to reach the threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate([np.empty(0, np.int64), *sets]), [len(hashes) for hashes in sets]
    )


def _sketch_batch(texts: pa.Array, n: int, share: Fraction) -> pa.Array:
    sets = shingle_sets(texts, n)
    hash_cutoff = min(int(share * 2**64), 2**64 - 1) - 2**63
    fields = {
        "size": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_hexdigest, sets), pa.string()),
        "screened": _sets_to_list_array(
            [hashes[: hashes.searchsorted(hash_cutoff)] for hashes in sets]
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _compute_sketches(texts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    sketch_texts = partial(
        _sketch_batch, n=n, share=_PREFILTER_MARGIN * (1 - threshold)
    )
    schema = "struct<size: long, digest: string, screened: array<long>>"
    sketch = map_texts("text", lambda: sketch_texts, schema).alias("sketch")
    row_id = F.monotonically_increasing_id().alias("row")
    return texts.select("key", sketch).select("key", row_id, "sketch.*")


def _prefilter_candidate_sets(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct sets that may have a link, each with its row count and smallest key."""
    postings = sketches.select("row", F.explode("screened").alias("token"))
    token_counts = postings.groupBy("token").agg(
        F.count("*").alias("sets"), F.max("row").alias("row")
    )
    unique_counts = (
        token_counts.filter("sets = 1").groupBy("row").agg(F.count("*").alias("own"))
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    non_empty = sketches.filter("size > 0").join(unique_counts, "row", "left")
    return (
        non_empty.filter(max_overlap >= _min_overlap(threshold))
        .groupBy("digest", "size")
        .agg(
            F.min("row").alias("set_id"),
            F.count("*").alias("copies"),
            _min_key().alias("key"),
        )
    )


def _with_tokens(sets: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    tokens = map_texts(
        "text",
        lambda: lambda batch: _sets_to_list_array(shingle_sets(batch, n)),
        "array<long>",
    )
    candidate_texts = texts.join(sets, "key").dropDuplicates(["key"])
    return candidate_texts.select("set_id", "size", "copies", tokens.alias("tokens"))


def _rank_tokens_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's shared ``tokens``, rarest first, and its prefix cells as ``anchors``.

    ``home`` is the median of the set's cells, which equals the majority cell if there is one.
    """
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("sets", "cell", "token"))
    ).alias("shared")
    shared_tokens = _shared_postings(sets).groupBy("set_id").agg(sorted_tokens)
    prefix_length = (F.size("shared") - _min_overlap(threshold) + 1).cast("int")
    joined = sets.drop("tokens").join(shared_tokens, "set_id").filter(prefix_length > 0)
    return joined.select(
        *("set_id", "size", "copies"),
        F.col("shared.token").alias("tokens"),
        F.slice("shared.cell", 1, prefix_length).alias("anchors"),
        F.get(F.sort_array("shared.cell"), F.shiftright(F.size("shared"), 1)).alias(
            "home"
        ),
    )


def _shared_postings(sets: DataFrame) -> DataFrame:
    """Return ``set_id``, ``token``, its ``sets`` count and ``cell`` for tokens in multiple sets.

    Common shingles use a broadcast join, so they are never shuffle keys and can't skew the join.
    """
    postings = sets.select("set_id", F.explode("tokens").alias("token"))
    token_counts = postings.groupBy("token").agg(
        F.count("*").alias("sets"), F.min("set_id").alias("cell")
    )
    shared_tokens = materialize(token_counts.filter("sets > 1"))
    is_common = (
        F.col("sets")
        > (shared_tokens.agg(F.sum("sets")).first()[0] or 0) // _COMMON_SHINGLES
    )
    common_tokens = F.broadcast(shared_tokens.filter(is_common))
    rare_postings = postings.join(common_tokens, "token", "left_anti").join(
        shared_tokens.filter(~is_common), "token"
    )
    return postings.join(common_tokens, "token").unionByName(rare_postings)


def _explode_prefix_cells(ranked: DataFrame) -> DataFrame:
    """Explode each set into one row per distinct ``cell`` in its prefix."""
    return ranked.drop("home").withColumn(
        "cell", F.explode(F.array_distinct("anchors"))
    )


def _find_all_links(
    ranked: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Count every link exactly once: from the clique size within a clique, otherwise in a tile."""
    home_sizes = ranked.groupBy("home").agg(
        _block_count(F.lit(True), block_shingles).alias("blocks"),
        F.count("*").alias("members"),
    )
    large_clusters = materialize(home_sizes.filter("blocks > 2"))
    if large_clusters.isEmpty():
        singleton_columns = {"family": F.col("set_id"), "passive": F.lit(False)}
        return _join_tiles(
            _explode_prefix_cells(ranked).withColumns(singleton_columns),
            threshold,
            block_shingles,
        )
    cliques = _find_clique_links(ranked.join(large_clusters, "home"), threshold)
    with_roots = ranked.join(cliques.select("set_id", "root"), "set_id", "left")
    placed = _explode_prefix_cells(
        with_roots.withColumn("family", F.coalesce("root", "set_id"))
    )
    flagged = _with_passive_flag(placed, among=placed.filter("root IS NOT NULL"))
    return cliques.unionByName(_join_tiles(flagged, threshold, block_shingles))


def _find_clique_links(clustered_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the links among the sets of each ``home`` that are guaranteed to form a clique.

    The centroid C contains the shingles found in a majority of the ``members``. Two sets containing
    a and b of those shingles overlap by at least a + b - |C|, and need an overlap of t / (1 + t)
    times their combined size. They are therefore linked if each one satisfies its half of that
    bound: a - |C| / 2 >= t / (1 + t) * size.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = clustered_sets.select(
        "home", "members", F.explode("tokens").alias("token")
    )
    majority_tokens = (
        postings.groupBy("home", "members", "token")
        .count()
        .filter("2 * count > members")
    )
    centroids = materialize(
        majority_tokens.groupBy("home").agg(F.collect_list("token").alias("centre"))
    )
    overlap = F.size(F.array_intersect("tokens", "centre")).cast("long")
    is_close = (2 * overlap - F.size("centre")) * (
        numerator + denominator
    ) >= 2 * numerator * F.col("size")
    members = lookup_join(clustered_sets, {"home": centroids}).filter(
        F.col("centre").isNotNull() & is_close
    )
    members = materialize(members.select("home", "set_id", "copies"))
    totals = members.groupBy("home").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("rows")
    )
    with_totals = lookup_join(members, {"home": totals})
    links = (F.col("rows") - F.col("copies")).alias("links")
    return materialize(with_totals.select("set_id", links, "root"))


def _find_spanning_links(
    ranked: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Find a subset of the links that yields the same connected components as all of them.

    A large cell is first joined with a one-block sample of its own sets, which connects most of it.
    Only the sets left outside its largest component are then compared with all the others.
    """
    placed = _explode_prefix_cells(ranked).withColumn("family", F.col("set_id"))
    cell_sizes = placed.groupBy("cell").agg(
        _block_count(F.lit(True), block_shingles).alias("blocks")
    )
    large_cells = materialize(cell_sizes.filter("blocks > 2"))
    is_unsampled = F.pmod(F.hash("set_id"), F.coalesce("blocks", F.lit(1))) > 0
    with_sample_flag = placed.join(large_cells, "cell", "left").withColumn(
        "passive", is_unsampled
    )
    initial_links = _join_tiles(with_sample_flag, threshold, block_shingles)
    if large_cells.isEmpty():
        return initial_links
    members = _with_component(
        placed.join(large_cells, "cell", "left_semi"), initial_links
    )
    members = materialize(
        members.drop("family").withColumnRenamed("component", "family")
    )
    flagged = _with_passive_flag(members, among=members)
    return initial_links.unionByName(_join_tiles(flagged, threshold, block_shingles))


def _with_passive_flag(placed: DataFrame, among: DataFrame) -> DataFrame:
    """Flag each cell's largest ``family`` as ``passive``, counting only the rows in ``among``."""
    family_sizes = among.groupBy("cell", "family").count()
    largest_families = materialize(
        family_sizes.groupBy("cell").agg(F.max_by("family", "count").alias("main"))
    )
    return placed.join(largest_families, "cell", "left").withColumn(
        "passive", F.expr("family <=> main")
    )


def _block_count(condition: Column, block_shingles: int) -> Column:
    load = F.sum(
        F.when(condition, F.greatest("size", F.lit(_MIN_SET_LOAD))).otherwise(0)
    )
    return F.least(F.ceil(load / block_shingles), F.count_if(condition))


def _join_tiles(
    placed: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Materialize each cell's links, skipping pairs within a ``family`` or both ``passive``."""

    def join_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        cell, *blocks = (part.as_py() for part in key)
        return join_tile(rows, cell, tuple(blocks), threshold)

    is_passive = F.col("passive")
    set_hash = F.xxhash64("set_id")
    cell_sizes = placed.groupBy("cell").agg(
        _block_count(~is_passive, block_shingles).alias("active_blocks"),
        _block_count(is_passive, block_shingles).alias("passive_blocks"),
        F.count("*").alias("members"),
    )
    active_blocks = F.col("active_blocks")
    passive_blocks = F.col("passive_blocks")
    passive_block = active_blocks + F.pmod(set_hash, passive_blocks)
    tile_count = F.when(is_passive, active_blocks).otherwise(
        active_blocks + passive_blocks
    )
    paired = placed.join(
        materialize(cell_sizes.filter("members > 1 AND active_blocks > 0")), "cell"
    )
    paired = paired.select(
        *("cell", "set_id", "family", "size", "copies", "tokens", "anchors"),
        F.when(is_passive, passive_block)
        .otherwise(F.pmod(set_hash, active_blocks))
        .alias("block"),
        F.explode(F.sequence(F.lit(0), tile_count - 1)).alias("other"),
    )
    block_pair = {
        "low": F.least("block", "other"),
        "high": F.greatest("block", "other"),
    }
    tile_key = "cell", *block_pair
    partitioned = paired.withColumns(block_pair).repartition(
        get_shuffle_partitions(placed.sparkSession), *tile_key
    )
    schema = "set_id long, links long, root long"
    return materialize(partitioned.groupBy(*tile_key).applyInArrow(join_group, schema))


def _with_component(sets: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges, "set_id", "root").withColumnRenamed(
        "node", "set_id"
    )
    joined = sets.join(components, "set_id", "left")
    return joined.withColumn("component", F.coalesce("component", "set_id"))


def _summarize_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return, for each ``digest``, the ``links`` per row and the ``first`` key of its component."""
    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    with_counts = _with_component(sets, edges).join(link_counts, "set_id", "left")
    links = (F.zeroifnull("links") + F.col("copies") - 1).alias("links")
    members = materialize(with_counts.select("digest", "key", "component", links))
    min_keys = materialize(members.groupBy("component").agg(_min_key().alias("first")))
    return lookup_join(members.drop("key"), {"component": min_keys}).drop("component")
