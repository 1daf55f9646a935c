from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cotista.operators import columns, dedupe, joins, ranking, series, skew
from cotista.operators.components import connected_components
from cotista.operators.correlation_join import find_correlated_pairs
from cotista.schemas import table
from cotista.settings import Period
from tests.support import collect_sorted_rows


def test_conform_to_schema_reorders_casts_and_pads_columns(spark):
    schema = table(b="string", a="int", c="date", d="int")
    df = spark.createDataFrame([(1, 2, 3)], "a long, b long, extra long")
    assert collect_sorted_rows(columns.conform_to_schema(df, schema, pad=True)) == [
        ("2", 1, None, None)
    ]
    with pytest.raises(columns.MissingColumnsError, match="c, d"):
        columns.conform_to_schema(df, schema)


def test_filter_period_compares_month_start(spark):
    months_df = spark.createDataFrame(
        [(date(2024, m, 1),) for m in range(1, 5)], "month_start date"
    )
    period = Period(date(2024, 1, 15), date(2024, 3, 1))
    filtered_df = columns.filter_period(months_df, period)
    assert collect_sorted_rows(filtered_df) == [
        (date(2024, 2, 1),),
        (date(2024, 3, 1),),
    ]
    assert columns.filter_period(months_df.toDF("other"), period).count() == 4


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 1, None), ("a", 3, None), (None, 1, "y")],
        "key string, n int, v string",
    )
    assert collect_sorted_rows(dedupe.keep_first_row(df, ["key"], ["n"])) == [
        (None, 1, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(dedupe.keep_latest_row(df, ["key"], ["n"])) == [
        (None, 1, "y"),
        ("a", 3, None),
    ]


def test_row_numbers_are_contiguous_across_slices(spark, spread_out):
    rng = random.Random(3)
    rows = [
        (n, rng.choice(["a", "a", "b", None]), rng.choice([None, 1, 2, n]))
        for n in range(500)
    ]
    df = spark.createDataFrame(rows, "id int, team string, score int")
    order_by = [F.desc("score"), "id"]
    sorted_rows = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))

    expected = [(position, *row) for position, row in enumerate(sorted_rows, 1)]
    assert collect_sorted_rows(ranking.number_rows(df, order_by)) == expected
    assert collect_sorted_rows(ranking.top_k(df, order_by, 7)) == expected[:7]
    assert set(
        collect_sorted_rows(ranking.number_rows_within(df, "team", order_by))
    ) == {
        (position, *row)
        for team in ("a", "b", None)
        for position, row in enumerate(
            (row for row in sorted_rows if row[1] == team), 1
        )
    }


def test_find_hot_keys_returns_only_skewed_keys(spark, configure):
    configure({skew.HOT_KEY_ROWS_CONF: "10000"})
    key = F.when(F.col("id") % 3 == 0, -1).when(
        F.col("id") % 3 == 1, F.col("id") % 1000
    )
    df = spark.range(300_000).withColumn("key", key)
    assert set(skew.find_hot_keys(df, "key")) == {-1, None}
    assert skew.find_hot_keys(df, "id") == {}


def test_key_above_row_limit_with_tiny_share_of_table_is_not_hot(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id < 9, -1, id % 20000) AS key", "id % 2 AS other"
    )
    hot_keys = skew.find_hot_keys_by_column(df, ["key", "other"], limit=1)
    assert hot_keys == {"key": {-1: 9}, "other": {0: 30_000, 1: 30_000}}


def test_single_key_is_split_into_balanced_slices(spark, spread_out):
    df = spark.range(20_000).withColumn("key", F.lit("hot"))
    slice_sizes_df = skew.sorted_slices(df, ["key", "id"]).groupBy("_slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 5_000


def test_previous_value_is_forward_filled_across_all_null_slices(spark, spread_out):
    rng = random.Random(5)
    rows = [("hot", n, float(n) if n in (3, 250, 251) else None) for n in range(400)]
    rows += [("busy", n, rng.choice([None, rng.random()])) for n in range(100)]
    rows += [("quiet", 1, 1.0), ("quiet", 2, None), ("quiet", 3, 3.0)]
    expected, last_non_null = [], {}
    for entity, time, value in sorted(rows, key=lambda row: row[:2]):
        expected.append((entity, time, value, last_non_null.get(entity)))
        if value is not None:
            last_non_null[entity] = value
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "entity string, time int, value double"
    )
    for hot_keys in ([], skew.find_hot_keys(df, "entity")):
        result_df = series.with_previous_value(
            df, "entity", ["time"], "value", "before", hot_keys
        )
        assert collect_sorted_rows(result_df) == expected


def test_salted_lookup_join_matches_left_join(spark, spread_out, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = [1] * 200 + [None] * 100 + [99] * 50 + list(range(20))
    fact_df = spark.createDataFrame(enumerate(keys), "id int, key int").repartition(8)
    dim_df = spark.createDataFrame(
        [(n, f"name {n}") for n in range(10)], "key int, name string"
    )
    joined_df = joins.lookup_join(fact_df, {"key": dim_df})
    assert collect_sorted_rows(joined_df, "key", "id", "name") == collect_sorted_rows(
        fact_df.join(dim_df, "key", "left")
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == 1}) > 1


def test_as_of_join_uses_latest_observation_at_or_before_event(spark):
    dates = [date(2024, 1, 1) + timedelta(n) for n in range(40)]
    observations_df = spark.createDataFrame(
        [("a", dates[2], 1.0), ("a", dates[5], 2.0)],
        "key string, seen date, price double",
    )
    events = [("a", dates[n]) for n in (1, 2, 4, 5, 10, 39)] + [
        ("b", dates[5]),
        ("a", None),
    ]
    events_df = spark.createDataFrame(events, "key string, day date")
    joined_df = joins.as_of_join(
        events_df, observations_df, "key", "day", "seen", horizon=dates[10]
    )
    prices = {(row.key, row.day): row.price for row in joined_df.collect()}
    assert [prices[event] for event in events] == [
        None,
        1.0,
        1.0,
        2.0,
        2.0,
        2.0,
        None,
        None,
    ]


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (1100, n) for n in range(1000, 1100)
    ]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2000, 2001), (3000, 3000)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    non_root_nodes = [*range(1, 300), *range(1001, 1101), 2001, 2002]
    assert collect_sorted_rows(components_df) == [
        (node, node // 1000 * 1000) for node in non_root_nodes
    ]


def test_correlation_join_emits_each_pair_once_in_dense_cell(spark):
    rng = np.random.default_rng(4)
    correlated_series = rng.normal(size=12) + rng.normal(size=(700, 12)) * 1e-4
    df = spark.createDataFrame(
        [
            (0, n, list(range(12)), values)
            for n, values in enumerate(correlated_series.tolist())
        ],
        "group int, id int, periods array<int>, values array<double>",
    )
    pairs = collect_sorted_rows(find_correlated_pairs(df, 0.99, 12))
    assert pairs == list(combinations(range(700), 2))


@pytest.mark.parametrize(("threshold", "min_shared"), [(0.99, 12), (0.9, 3)])
def test_correlation_join_matches_brute_force(spark, threshold, min_shared):
    rng = np.random.default_rng(11)
    strategies = rng.normal(size=(6, 40))
    histories = {}
    for series_id in range(240):
        values = strategies[series_id % 6] * rng.uniform(0.1, 5) + rng.normal()
        values += rng.normal(size=40) * values.std() * rng.choice([0.05, 0.1, 0.15, 1])
        if series_id % 17 == 0:
            values[20] += 500
        if series_id % 41 == 0:
            values[:25] = 0.1
        start, stop = rng.choice([0, 0, 0, 0, 10, 13, 28]), rng.choice([40, 40, 40, 25])
        gaps = rng.choice(40, 3) if series_id % 10 == 0 else []
        histories[series_id] = {
            p: float(values[p]) for p in range(start, stop) if p not in gaps
        }

    def is_correlated_pair(a: int, b: int) -> bool:
        shared_periods = histories[a].keys() & histories[b].keys()
        x, y = (
            [histories[side][period] for period in shared_periods] for side in (a, b)
        )
        comparable = (
            len(shared_periods) >= min_shared and len(set(x)) > 1 and len(set(y)) > 1
        )
        return (
            (a < 200) == (b < 200)
            and comparable
            and np.corrcoef(x, y)[0, 1] >= threshold
        )

    df = spark.createDataFrame(
        [
            (n < 200, n, list(history), list(history.values()))
            for n, history in histories.items()
        ],
        "group boolean, id int, periods array<int>, values array<double>",
    )
    pairs_df = find_correlated_pairs(df, threshold, min_shared)
    actual = sorted(tuple(sorted(row)) for row in pairs_df.collect())
    expected = [
        pair for pair in combinations(histories, 2) if is_correlated_pair(*pair)
    ]
    assert len(expected) > 300
    assert actual == expected
