"""Read downloaded closing prices into long format, by local trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.functions.dates import in_period, month_start
from cotista.functions.parsing import is_finite, parse_local_day
from cotista.operators.columns import with_column_no_pushdown
from cotista.runtime import materialize
from cotista.schemas import RAW
from cotista.settings import Period


def read_prices(quotes: DataFrame, period: Period, single_ticker: str) -> DataFrame:
    """Return one row per finite close in the period, keyed by ``quote_id`` and ``position``.

    Single-series downloads don't include a ticker, so they are labelled ``single_ticker``.
    """
    single_quote = F.struct(
        F.lit(single_ticker).alias("ticker"), F.col("single_close").alias("adj_close")
    )
    closes = F.posexplode(F.coalesce("closes", F.array(single_quote))).alias(
        "offset", "quote"
    )
    return (
        with_column_no_pushdown(quotes, "date", parse_local_day(F.col("quote_time")))
        .filter(in_period(F.col("date"), period))
        .select("quote_id", "date", closes)
        .select(
            "quote_id",
            (F.col("offset") + 1).alias("position"),
            "date",
            "quote.ticker",
            F.col("quote.adj_close").alias("close"),
            month_start("date").alias("month"),
        )
        .filter(is_finite(F.col("close")))
    )


def extract_tickers(quotes: DataFrame, single_ticker: str) -> DataFrame:
    """Return the ``ticker`` of every close, valid or not, without the cost of parsing."""
    tickers = F.coalesce("closes.ticker", F.array(F.lit(single_ticker)))
    return quotes.select(F.explode(tickers).alias("ticker"))


def read_landed_quotes(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse JSON Lines files and return the quotes and the unreadable files.

    A file with a corrupt record or a null ``quote_id`` is rejected and listed with a ``detail``.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    lines_df = files.select(
        "file_path", F.posexplode(F.split(text, "\n")).alias("place", "line")
    )
    schema = f"{RAW['market_quotes'].ddl}, broken string"
    quote = F.from_json("line", schema, {"columnNameOfCorruptRecord": "broken"}).alias(
        "quote"
    )
    parsed_df = materialize(
        lines_df.filter(F.col("line").rlike(r"\S")).select("file_path", "place", quote)
    )
    invalid_df = parsed_df.filter("quote.broken IS NOT NULL OR quote.quote_id IS NULL")
    detail = F.format_string("Line %d isn't a quote", F.min("place") + 1).alias(
        "detail"
    )
    unreadable_df = materialize(invalid_df.groupBy("file_path").agg(detail))
    valid_df = parsed_df.join(unreadable_df, "file_path", "left_anti")
    return valid_df.select("quote.*").drop("broken"), unreadable_df
