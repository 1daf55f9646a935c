"""Parse saved responses from the central bank's time-series API into dated observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.functions.dates import in_period
from cotista.functions.parsing import parse_day_first_date, parse_number
from cotista.operators.columns import with_column_no_pushdown
from cotista.settings import Period

# API series codes for the daily policy rate (Selic) and monthly inflation (IPCA).
SERIES = {11: "selic_daily_pct", 433: "ipca_monthly_pct"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LANDED_PATH_PATTERN = r"(?:\A|/)(-?\d+)/(-?\d+)(?:\.[^/]*)?\z"


def read_observations(responses: DataFrame, period: Period) -> DataFrame:
    """Return one ``value`` per ``indicator`` and ``date`` in the period.

    Invalid entries are dropped first. The rest are deduplicated by keeping the last entry of the
    latest response, so a revision replaces the previously published value.
    """
    indicator = F.coalesce(
        *(F.when(F.col("series_code") == code, name) for code, name in SERIES.items())
    )
    json_df = _filter_known_series(responses).select(
        "response_id",
        indicator.alias("indicator"),
        F.posexplode(_split_json_array(F.col("body"))).alias("place", "text"),
    )
    entries_df = with_column_no_pushdown(
        json_df, "entry", F.from_json("text", "data string, valor string")
    )
    typed_df = entries_df.withColumns(
        {
            "date": parse_day_first_date(F.col("entry.data")),
            "value": parse_number(F.col("entry.valor")),
        }
    )
    return (
        typed_df.filter(in_period(F.col("date"), period) & F.col("value").isNotNull())
        .groupBy("indicator", "date")
        .agg(F.max_by("value", F.struct("response_id", "place")).alias("value"))
    )


def find_unreadable_responses(responses: DataFrame) -> DataFrame:
    """Return responses for known series whose body isn't a valid JSON array, with a ``reason``."""
    body = F.col("body")
    reason = (
        F.when(body.isNull(), "no_body")
        .when(body.rlike(r"\A\s*\["), "broken_array")
        .otherwise("not_an_array")
    )
    return (
        _filter_known_series(responses)
        .filter(_split_json_array(body).isNull())
        .select("response_id", "series_code", reason.alias("reason"))
    )


def read_landed_responses(files: DataFrame) -> DataFrame:
    """Read responses from UTF-8 files whose paths end in ``<series code>/<response id>.json``."""

    def extract_id(group: int, data_type: str) -> Column:
        return F.regexp_extract("file_path", _LANDED_PATH_PATTERN, group).try_cast(
            data_type
        )

    return files.select(
        "file_path",
        extract_id(2, "bigint").alias("response_id"),
        F.when(extract_id(2, "bigint").isNotNull(), extract_id(1, "int")).alias(
            "series_code"
        ),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def find_landed_problems(responses: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``detail`` for landed responses with an invalid path or body."""
    code = F.col("series_code")
    detail = F.when(code.isNull(), "The path names no series and response").when(
        code.isin(*SERIES) & _split_json_array(F.col("body")).isNull(),
        "Not a complete JSON array",
    )
    return responses.select("file_path", detail.alias("detail")).dropna()


def _filter_known_series(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("series_code").isin(*SERIES))


def _split_json_array(body: Column) -> Column:
    """Split a JSON array into one JSON string per element; null unless the body is a single array.

    Elements are parsed individually later, so a malformed one doesn't invalidate the rest. Spark
    ignores anything after the first JSON value, so the body is wrapped in an outer array, where
    trailing text causes a parse error.
    """
    wrapped_body = F.concat(F.lit("["), body, F.lit(",[]]"))
    arrays = F.from_json(wrapped_body, "array<array<string>>", _STRICT_JSON_OPTIONS)
    return F.when(F.size(arrays) == 2, arrays[0])
