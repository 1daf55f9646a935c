"""Uniqueness, referential integrity and value checks for the raw ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.functions.dates import in_period
from cotista.functions.parsing import parse_date, parse_money
from cotista.operators.columns import with_column_no_pushdown
from cotista.operators.joins import lookup_join
from cotista.runtime import materialize
from cotista.settings import REDEMPTION, SUBSCRIPTION, Period

DUPLICATE_ID_CHECK = "repeated_id"

# Row-level checks, as SQL predicates that are true when a row fails. A null result is a pass.
ROW_CHECKS = {
    "invalid_date": "day IS NULL",
    "invalid_amount": "money IS NULL",
    "nonpositive_amount": "money <= 0",
    "unknown_type": f"coalesce(transaction_type, '') NOT IN ('{SUBSCRIPTION}', '{REDEMPTION}')",
    "unknown_fund": "fund_found IS NULL",
    "unknown_customer": "customer_found IS NULL",
    "unknown_account": "account_found IS NULL",
    "wrong_owner": "customer_id != owner_id",
    "before_opening": "day < account_open_date",
    "outside_calendar": "NOT in_calendar",
}
CHECKS = (DUPLICATE_ID_CHECK, *ROW_CHECKS)


def find_invalid_rows(
    ledger: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    funds: DataFrame,
    calendar: Period,
) -> DataFrame:
    """Return the raw rows that fail any check, with their ``failed_checks``.

    Identical rows are grouped and counted in ``copies``. Among rows that share a transaction ID,
    one row from the earliest export is treated as the original and the rest as duplicates.
    """
    duplicate_ids = materialize(
        ledger.groupBy("transaction_id")
        .agg(
            F.count("*").alias("deliveries"), F.min("export_date").alias("first_export")
        )
        .filter(F.col("deliveries") > 1)
    )
    match_flag = F.lit(True)
    enriched = lookup_join(
        ledger,
        {
            "transaction_id": duplicate_ids.select("transaction_id", "first_export"),
            "customer_id": customers.select(
                "customer_id", match_flag.alias("customer_found")
            ),
            "account_id": accounts.select(
                "account_id",
                match_flag.alias("account_found"),
                F.col("customer_id").alias("owner_id"),
                "account_open_date",
            ),
        },
    ).join(funds.select("fund_key", match_flag.alias("fund_found")), "fund_key", "left")
    typed = with_column_no_pushdown(
        enriched, "day", parse_date(F.col("transaction_date"))
    )
    typed = with_column_no_pushdown(typed, "money", parse_money(F.col("amount")))
    failures = F.concat_ws(
        ",",
        *(F.when(F.expr(predicate), name) for name, predicate in ROW_CHECKS.items()),
    )
    flagged_rows = (
        typed.withColumn("in_calendar", in_period(F.col("day"), calendar))
        .withColumn("failures", failures)
        .filter((F.col("failures") != "") | F.col("first_export").isNotNull())
        .groupBy(*ledger.columns, "failures", "first_export")
        .count()
    )
    return flagged_rows.select(
        *ledger.columns, F.inline(_split_original_and_duplicates())
    ).filter((F.col("copies") > 0) & (F.size("failed_checks") > 0))


def count_violations(invalid_rows: DataFrame, rows_checked: int) -> DataFrame:
    """Return one row per check, with the number of ledger rows that fail it."""

    def violation_count(check: str) -> Column:
        copies = F.when(F.array_contains("failed_checks", check), F.col("copies"))
        return F.coalesce(F.sum(copies), F.lit(0)).alias(check)

    totals = invalid_rows.agg(*map(violation_count, CHECKS)).unpivot(
        [], CHECKS, "check_name", "violations"
    )
    return totals.select(
        "check_name",
        F.lit(rows_checked).cast("bigint").alias("rows_checked"),
        "violations",
    )


def _split_original_and_duplicates() -> Column:
    """Split a group of identical rows into the original, if present, and its duplicates."""
    failed_checks = F.array_remove(F.split("failures", ","), "")
    original_count = (
        F.when(F.col("export_date") > F.col("first_export"), 0)
        .otherwise(1)
        .cast("bigint")
    )
    return F.array(
        F.struct(failed_checks.alias("failed_checks"), original_count.alias("copies")),
        F.struct(
            F.array_prepend(failed_checks, DUPLICATE_ID_CHECK).alias("failed_checks"),
            (F.col("count") - original_count).alias("copies"),
        ),
    )
