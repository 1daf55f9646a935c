"""The silver layer: typed, cleaned rows at the grain of their source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.functions.dates import date_key, month_start
from cotista.functions.parsing import parse_date, parse_money
from cotista.operators.columns import conform_to_schema, with_column_no_pushdown
from cotista.operators.dedupe import keep_first_row
from cotista.operators.flows import net_flow
from cotista.operators.series import with_daily_return
from cotista.operators.skew import find_hot_keys
from cotista.schemas import SILVER
from cotista.sources.filings import get_arrival_order_columns
from cotista.sources.indicators import SERIES


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Parse customer birth and signup dates, keeping all rows."""
    typed_df = raw_df.withColumns(
        {name: parse_date(F.col(name)) for name in ("birth_date", "signup_date")}
    )
    return conform_to_schema(typed_df, SILVER["silver_internal_customers"])


def clean_accounts(raw_df: DataFrame) -> DataFrame:
    """Parse account opening dates, keeping all rows."""
    typed_df = raw_df.withColumn(
        "account_open_date", parse_date(F.col("account_open_date"))
    )
    return conform_to_schema(typed_df, SILVER["silver_internal_accounts"])


def filter_valid_transactions(raw_df: DataFrame) -> DataFrame:
    """Return typed transactions with a non-null date and product key, keeping any extra columns.

    Invalid amounts default to 0. Duplicates, unmatched keys and unknown types are all retained.
    """
    parsed_df = with_column_no_pushdown(
        raw_df, "transaction_date", parse_date(F.col("transaction_date"))
    )
    valid_df = parsed_df.filter(
        F.col("transaction_date").isNotNull() & F.col("fund_key").isNotNull()
    )
    return valid_df.withColumn(
        "amount", F.coalesce(parse_money(F.col("amount")), F.lit(0))
    )


def clean_transactions(raw_df: DataFrame) -> DataFrame:
    """Return valid ledger transactions conformed to the silver schema."""
    return conform_to_schema(
        filter_valid_transactions(raw_df), SILVER["silver_internal_transactions"]
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return typed reports with a non-null fund CNPJ and date."""
    parsed_df = with_column_no_pushdown(reports, "date", F.col("date"))
    return parsed_df.filter(F.col("fund_cnpj").isNotNull() & F.col("date").isNotNull())


def fund_days(reports: DataFrame) -> DataFrame:
    """Return valid reports with their daily net flow and return.

    Duplicate reports for a day are retained in arrival order. Returns are computed across month
    boundaries and date gaps.
    """
    arrival_columns = get_arrival_order_columns(reports)
    valid_df = filter_valid_reports(reports).withColumn(
        "month_start", month_start("date")
    )
    # The month is redundant as a sort key, but lets the monthly aggregation reuse this sort.
    order_by = ["month_start", "date", *arrival_columns]
    hot_keys = find_hot_keys(
        reports.filter(F.col("fund_cnpj").isNotNull()), "fund_cnpj"
    )
    daily_df = with_daily_return(
        valid_df, "fund_cnpj", order_by, "share_value", hot_keys
    ).withColumns(
        {
            "date_key": date_key("date"),
            "daily_net_flow": net_flow("daily_application", "daily_redemption"),
        }
    )
    value_columns = [
        name for name in SILVER["silver_cvm_fund_daily"].columns if name != "report_seq"
    ]
    return daily_df.select(*arrival_columns, *value_columns)


def registry(entries: DataFrame) -> DataFrame:
    """Deduplicate the registry, keeping the first record per fund regardless of status."""
    valid_df = entries.filter(F.col("fund_cnpj").isNotNull())
    deduplicated_df = keep_first_row(
        valid_df, ["fund_cnpj"], get_arrival_order_columns(entries)
    )
    return conform_to_schema(deduplicated_df, SILVER["silver_cvm_registry"])


def build_macro_daily(observations: DataFrame) -> DataFrame:
    """Pivot the policy rate and inflation to one row per observed date, without filling gaps."""
    pivoted_df = observations.groupBy("date").agg(
        *(
            F.max(F.when(F.col("indicator") == name, F.col("value"))).alias(name)
            for name in SERIES.values()
        )
    )
    return conform_to_schema(
        pivoted_df.withColumn("month", month_start("date")),
        SILVER["silver_macro_daily"],
    )


def build_market_daily(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return closing prices with a non-null ticker, adding the return since its previous close.

    ``tickers`` holds the ticker of each close and is cheaper to count than the parsed ``prices``.
    """
    has_ticker = F.col("ticker").isNotNull()
    order_by = ["month", "date", "quote_id", "position"]
    hot_keys = find_hot_keys(tickers.filter(has_ticker), "ticker")
    daily_df = with_daily_return(
        prices.filter(has_ticker), "ticker", order_by, "close", hot_keys
    )
    return conform_to_schema(daily_df, SILVER["silver_market_daily"])
