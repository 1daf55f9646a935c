"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from cotista.analytics import investors
from cotista.cli import named_queries
from cotista.plans import dashboard
from cotista.plans.publish import publish_tables
from cotista.plans.tables import Tables
from cotista.runtime import get_core_count
from cotista.schemas import GOLD, SILVER
from cotista.settings import Period
from tests.support import (
    make_transaction,
    get_physical_plan,
    collect_sorted_rows,
    write_raw_tables,
)

QUERIES = named_queries()


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def get_shuffle_keys(df) -> list[str]:
    """Return the partitioning keys of each hash shuffle, in reverse execution order."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\),", get_physical_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


@pytest.mark.parametrize("name", SILVER | GOLD)
def test_table_plans_avoid_python_udfs_non_equi_joins_and_single_partitions(
    spark, tiny_dir, name
):
    plan = get_physical_plan(Tables(spark, tiny_dir)[name])
    assert not re.search(
        "EvalPython|InPandas|InArrow|NestedLoop|Cartesian|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name",
    ["gold_public_funds_monthly", "gold_risk_return", "rolling_fund_performance"],
)
def test_reports_and_registry_are_each_shuffled_once(spark, tiny_dir, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert get_shuffle_keys(QUERIES[name](spark, tiny_dir)) == [
        "fund_cnpj",
        "fund_cnpj",
    ]


def test_transactions_are_aggregated_before_customer_join(spark, tiny_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(Tables(spark, tiny_dir)["gold_city_investment"])
    assert plan.index("SortMergeJoin [customer_id") < plan.index(
        "partial_sum(application_amount"
    )


def test_customer_position_running_totals_share_one_shuffle(spark, tiny_dir):
    assert len(get_shuffle_keys(QUERIES["customer_positions"](spark, tiny_dir))) == 2


def test_cube_partition_count_scales_with_investor_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(investors, "_CUBE_ROWS_PER_TASK", 5, raising=False)
    num_partitions = 2 * get_core_count(spark)
    transactions = [
        make_transaction(n, customer_id=n) for n in range(5 * num_partitions)
    ]
    cube_df = QUERIES["flow_cube"](
        spark, write_raw_tables(spark, tmp_path, internal_transactions=transactions)
    )
    assert re.search(
        rf"\(customer_id#\d+L, {num_partitions}\), REPARTITION_BY_NUM",
        get_physical_plan(cube_df),
    )
    assert collect_sorted_rows(cube_df, "investor_count") == [(len(transactions),)] * 16


def test_values_are_parsed_once_and_unused_columns_are_pruned(spark, tiny_dir):
    plan = get_physical_plan(Tables(spark, tiny_dir)["gold_risk_return"])
    for name in ("dt_comptc", "vl_quota", "captc_dia"):
        assert plan.count(f"RLIKE({name}") == 1
    assert "vl_total" not in plan and "nr_cotst" not in plan


def test_top_five_funds_limit_is_applied_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(QUERIES["class_monthly_returns"](spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


def test_period_filter_is_pushed_down_to_published_mart_scan(lake, tiny_dir):
    name = "gold_internal_flows_monthly"
    period = Period(date(2024, 1, 1), date(2024, 6, 1))
    mart_df = publish_tables(lake, [name], tiny_dir)[name]
    plan = get_physical_plan(dashboard.monthly_flow_volumes(mart_df, period))
    assert "GreaterThanOrEqual(month_start,2024-01-01)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "read_fund_reports",
        "read_fund_registry",
        "gold_risk_return",
        "formatted_fund_report",
    ],
)
def test_codegen_methods_stay_under_jit_size_limit(
    spark, tiny_dir, configure, capsys, name
):
    """The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is several times slower."""
    configure({"spark.sql.adaptive.enabled": "false"})
    QUERIES[name](spark, tiny_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
