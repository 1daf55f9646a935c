from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from cotista.llm import queries, va_file
from cotista.llm.multi_index import build_multi_index, nearest_cells
from cotista.llm.va_file import ApproximationFile, exact_top_k, fit_grid
from cotista.llm.vectors import TilingConfig
from tests.llm.corpus import (
    assert_matches_reference_sql,
    read_raw_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

SMALL_TILES = TilingConfig(shard_rows=60, block_rows=10)
INVALID_ROWS = [(900, None), (901, []), (902, [1, None]), (None, [9, 9])]


def create_embeddings_df(
    spark, rows: list[tuple], element_type: pa.DataType = pa.float64()
):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(2))


def dot(a: list, b: list):
    return sum(x * y for x, y in zip(a, b))


def cosine(a: list, b: list) -> float:
    return dot(a, b) / (math.sqrt(dot(a, a)) * math.sqrt(dot(b, b)))


def brute_force_knn(
    rows: list[tuple], query_stride: int, similarity_fn, k: int
) -> list[tuple]:
    neighbors = []
    for query_id, query in dict(
        row for row in rows if row[0] % query_stride == 0
    ).items():
        ranked = sorted(
            (-similarity_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbors


def make_skewed_rows(spread: int) -> list[tuple]:
    """Return rows where a third of the vectors are identical, plus a duplicate row and a short vector."""
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (240, 7)).tolist()
    rows = [(n, vectors[n if n % 3 else 0]) for n in range(240)]
    return [*rows, rows[10], (250, [spread, 1])]


def test_exact_top_k_matches_brute_force_with_ties(spark):
    rows = make_skewed_rows(spread=3)
    embeddings_df = create_embeddings_df(
        spark, [*rows, *INVALID_ROWS, (910, [2**40])], pa.int64()
    )
    neighbors_df = exact_top_k(
        embeddings_df,
        embeddings_df.filter("vec_id % 10 = 0"),
        4,
        bits=2,
        tiling=SMALL_TILES,
    )
    assert_same_rows(neighbors_df.collect(), brute_force_knn(rows, 10, dot, 4))


def test_score_bounds_hold_and_prune_most_exact_reads():
    vectors = np.random.default_rng(1).normal(size=(4000, 32))
    ids = np.arange(4000)
    reads = []
    grid = fit_grid(vectors[:1000], bits=6)
    approx_file = ApproximationFile(grid, ids, *grid.approximate(vectors))
    for query, (lower, upper) in zip(vectors, approx_file.bounds(vectors[:20])):
        assert (lower <= vectors @ query).all() and (vectors @ query <= upper).all()
    query_batch = ids[:20], vectors[:20]
    thresholds = [
        lower_bounds.min() for lower_bounds, _ in approx_file.prospects(*query_batch, 5)
    ]
    results = approx_file.search(
        *query_batch,
        thresholds,
        5,
        lambda indices: reads.extend(indices) or vectors[indices],
    )
    for query_id, (neighbor_ids, _) in enumerate(results):
        assert (
            neighbor_ids.tolist()
            == [n for n in np.argsort(-vectors @ vectors[query_id]) if n != query_id][
                :5
            ]
        )
    assert len(reads) < 0.02 * 20 * 4000


def test_most_shards_are_pruned_despite_outlier(spark, monkeypatch):
    shard_visits = []
    original_select_shards = va_file._worth_reading
    monkeypatch.setattr(
        va_file,
        "_worth_reading",
        lambda *args: shard_visits.append(original_select_shards(*args))
        or shard_visits[-1],
    )
    vectors = np.random.default_rng(5).integers(-500, 501, (3000, 8)).tolist()
    rows = [*enumerate(vectors), (3001, [10**8, -(10**8)])]
    embeddings_df = create_embeddings_df(spark, rows, pa.int64())
    queries_df = embeddings_df.filter("vec_id % 300 = 0")
    neighbors_df = exact_top_k(
        embeddings_df, queries_df, 2, tiling=SMALL_TILES, max_sample=500
    )
    assert_same_rows(neighbors_df.collect(), brute_force_knn(rows, 300, dot, 2))
    assert shard_visits[0].count() < 0.25 * queries_df.count() * SMALL_TILES.shards(
        len(rows)
    )


def test_highest_inner_products_match_reference_sql(spark, small_dir):
    neighbors_df = queries.highest_inner_products(spark, small_dir)
    assert_matches_reference_sql(neighbors_df, "highest_inner_products", small_dir)


def test_nearest_cells_yields_all_cells_ordered_by_summed_distance():
    first_distances = np.random.default_rng(2).random(5)
    second_distances = np.random.default_rng(3).random(7)
    assert (
        list(nearest_cells(first_distances, second_distances))
        == np.argsort(first_distances[:, None] + second_distances, None).tolist()
    )


def test_exhaustive_multi_index_search_matches_brute_force(spark):
    rows = make_skewed_rows(spread=1000)
    invalid_rows = [
        *INVALID_ROWS,
        (910, [0, 0]),
        (920, [math.nan, 1]),
        (930, [math.inf, 1]),
    ]
    embeddings_df = create_embeddings_df(spark, [*rows, *invalid_rows])
    index = build_multi_index(embeddings_df, recall=1, max_sample=100)
    assert index.cell_sizes.sum() == len(rows)
    neighbors_df = index.search(embeddings_df.filter("vec_id % 10 = 0"), 4, SMALL_TILES)
    assert_same_rows(neighbors_df.collect(), brute_force_knn(rows, 10, cosine, 4))


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_recall_on_stored_vectors(spark, request, data):
    raw_dir = request.getfixturevalue(data)
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_raw_rows(raw_dir, "embeddings")
    }
    ground_truth = {
        (row[0], row[2])
        for row in brute_force_knn(list(vectors.items()), 50, cosine, 5)
    }
    neighbors = queries.nearest_by_cosine(spark, raw_dir).collect()
    assert len(neighbors) == len(ground_truth)
    assert len(
        {(row.query_id, row.vec_id) for row in neighbors} & ground_truth
    ) >= 0.9 * len(ground_truth)
    for row in neighbors:
        assert row.score == pytest.approx(
            cosine(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )


def test_clustered_vectors_require_scanning_small_fraction_of_index(spark):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(40, 16))
    points = centroids[np.arange(4000) % 40] + 0.1 * rng.normal(size=(4000, 16))
    assert (
        build_multi_index(
            create_embeddings_df(spark, list(enumerate(points.tolist())))
        ).visit_share
        < 0.1
    )


@pytest.mark.parametrize("rows", [[], [(0, [2.0]), (1, [-0.5]), (2, [math.nan])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    expected = [(0, 1, 1, -1.0), (1, 1, 0, -1.0)] if rows else []
    assert collect_sorted_rows(exact_top_k(embeddings_df, embeddings_df, 5)) == expected
    assert (
        collect_sorted_rows(build_multi_index(embeddings_df).search(embeddings_df, 5))
        == expected
    )
