"""Test that a refresh scales task count with input size, keeping rows per task bounded."""

from __future__ import annotations

import pytest

from cotista import runtime
from cotista.jobs import queries as jobs
from tests.support import (
    CUSTOMER,
    PRODUCT,
    make_transaction,
    report,
    collect_sorted_rows,
    write_parquet,
    write_raw_tables,
)

ROWS_PER_TASK = 5
MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    """Configure a single shuffle partition and a small target row count per task."""
    monkeypatch.setattr(runtime, "_ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    configure(
        {
            SHUFFLE_PARTITIONS_CONF: "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def get_max_rows_per_task(df) -> int:
    """Return the row count of the largest file, since each task writes its own file."""
    return max(
        row["count"] for row in df.groupBy("_metadata.file_path").count().collect()
    )


def test_scan_and_aggregation_tasks_scale_with_ledger_size(spark, lake, tmp_path):
    ids = range(3 * runtime.get_core_count(spark) * ROWS_PER_TASK)
    customers = [
        {**CUSTOMER, "customer_id": customer_id, "city": str(customer_id)}
        for customer_id in ids
    ]
    lookup_tables = {
        "internal_customers": customers,
        "internal_accounts": [],
        "internal_funds": [PRODUCT],
    }
    for name, rows in lookup_tables.items():
        write_parquet(spark, tmp_path / f"{name}.parquet", name, rows)
    for start_id in ids[::ROWS_PER_TASK]:
        transactions = [
            make_transaction(n, customer_id=n)
            for n in range(start_id, start_id + ROWS_PER_TASK)
        ]
        path = tmp_path / "internal_transactions.parquet" / f"{start_id}.parquet"
        write_parquet(spark, path, "internal_transactions", transactions)

    jobs.ledger_only_refresh(spark, str(tmp_path), lake.path)

    gold = lake.gold.snapshot()
    assert get_max_rows_per_task(gold["fact_transactions"]) <= 2 * ROWS_PER_TASK
    assert get_max_rows_per_task(gold["gold_city_investment"]) <= 3 * ROWS_PER_TASK
    metric_columns = ("investor_count", "applications")
    assert collect_sorted_rows(gold["gold_city_investment"], *metric_columns) == [
        (1, 10)
    ] * len(ids)
    assert collect_sorted_rows(
        gold["gold_investor_profile_fund_type"], *metric_columns
    ) == [(len(ids), 10 * len(ids))]


def test_sort_tasks_scale_with_report_count(spark, lake, tmp_path):
    reports = [
        report(2 * fund + day, f"2024-01-0{day}", str(day), fund=str(fund))
        for fund in range(40)
        for day in (1, 2)
    ]
    raw_dir = write_raw_tables(spark, tmp_path / "raw", fund_daily_reports=reports)
    jobs.full_refresh(spark, raw_dir, lake.path)
    daily_df = lake.silver.read("silver_cvm_fund_daily")
    assert get_max_rows_per_task(daily_df) <= 3 * ROWS_PER_TASK
    assert (
        collect_sorted_rows(daily_df, "daily_return") == [(None,)] * 40 + [(1.0,)] * 40
    )


def test_sort_tasks_scale_with_exploded_close_count(spark, lake, tmp_path):
    quotes = [
        {
            "quote_id": day,
            "quote_time": f"2024-01-0{day}",
            "closes": [
                {"ticker": str(ticker), "adj_close": float(day)} for ticker in range(40)
            ],
        }
        for day in (1, 2)
    ]
    jobs.full_refresh(
        spark,
        write_raw_tables(spark, tmp_path / "raw", market_quotes=quotes),
        lake.path,
    )
    daily_df = lake.silver.read("silver_market_daily")
    assert get_max_rows_per_task(daily_df) <= 3 * ROWS_PER_TASK
    assert (
        collect_sorted_rows(daily_df, "daily_return") == [(None,)] * 40 + [(1.0,)] * 40
    )


def test_partition_counts_are_never_lowered_and_are_restored_after_error(
    spark, configure
):
    configure({SHUFFLE_PARTITIONS_CONF: "2000"})
    for num_tasks, expected in [(1000, ["1000", "2000"]), (3000, ["3000", "3000"])]:
        with pytest.raises(OSError), runtime.tasks_sized_for(
            spark, num_tasks * ROWS_PER_TASK
        ):
            assert [
                spark.conf.get(MIN_SCAN_PARTITIONS_CONF),
                spark.conf.get(SHUFFLE_PARTITIONS_CONF),
            ] == expected
            raise OSError("stopped for the test")
        assert [
            spark.conf.get(MIN_SCAN_PARTITIONS_CONF, None),
            spark.conf.get(SHUFFLE_PARTITIONS_CONF),
        ] == [None, "2000"]
