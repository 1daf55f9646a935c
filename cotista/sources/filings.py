"""Read the regulator's filings (daily fund reports and the fund registry) into typed DataFrames.

The input is either landed files or tables of unpacked text. Both produce the same typed columns
and differ only in the columns that record arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.functions.parsing import parse_count, parse_date, parse_money, parse_number
from cotista.operators.columns import union_by_name
from cotista.operators.ranking import number_rows
from cotista.sources import archives, delimited
from cotista.sources.archives import UnpackedFiles

ColumnParser = Callable[[Column], Column] | None

# Source column name -> (target column name, parser). String columns have no parser.
REPORT_COLUMNS: dict[str, tuple[str, ColumnParser]] = {
    "cnpj_fundo": ("fund_cnpj", None),
    "dt_comptc": ("date", parse_date),
    "vl_total": ("total_assets", parse_money),
    "vl_quota": ("share_value", parse_number),
    "vl_patrim_liq": ("net_worth", parse_money),
    "captc_dia": ("daily_application", parse_money),
    "resg_dia": ("daily_redemption", parse_money),
    "nr_cotst": ("quota_holders", parse_count),
}
REGISTRY_COLUMNS: dict[str, tuple[str, ColumnParser]] = {
    "cnpj_fundo": ("fund_cnpj", None),
    "denom_social": ("public_fund_name", None),
    "sit": ("status", None),
    "classe": ("public_fund_class", None),
    "dt_reg": ("registry_date", parse_date),
    "dt_const": ("constitution_date", parse_date),
    "dt_cancel": ("cancel_date", parse_date),
}
# Fund id headers. Newer files use the second; the first takes precedence if both are present.
ID_HEADERS = ("CNPJ_FUNDO", "CNPJ_FUNDO_CLASSE")

_VALUE_HEADERS = [name.upper() for name in REPORT_COLUMNS if name != "cnpj_fundo"]
_ARRIVAL_COLUMNS = ("report_seq", "registry_seq", "file_path", "member_name", "row_no")


def get_arrival_order_columns(filings: DataFrame) -> list[str]:
    """Return the columns that define arrival order: a sequence number or the file position."""
    available_columns = filings.columns
    return [name for name in _ARRIVAL_COLUMNS if name in available_columns]


def with_report_seq(landed_df: DataFrame) -> DataFrame:
    """Replace file, member and row number with an ordered ``report_seq``, as in unpacked tables."""
    member_key = ["file_path", "member_name"]
    positions_df = number_rows(landed_df.select(*member_key).distinct(), member_key)
    seq = F.shiftleft("position", 32) + F.col("row_no")
    value_columns = landed_df.drop(*member_key, "row_no").columns
    return landed_df.join(positions_df, member_key).select(
        seq.alias("report_seq"), *value_columns
    )


def cast_reports(reports: DataFrame) -> DataFrame:
    """Rename and cast unpacked report columns. Keeps all rows; other columns come first."""
    return _rename_and_cast(reports, REPORT_COLUMNS)


def cast_registry(registry: DataFrame) -> DataFrame:
    """Rename and cast unpacked registry columns. Keeps all rows; other columns come first."""
    return _rename_and_cast(registry, REGISTRY_COLUMNS)


def read_reports(files: UnpackedFiles) -> DataFrame:
    """Read landed report files as typed rows, skipping members that lack an id or date column."""
    headers = {name: [name.upper()] for name in REPORT_COLUMNS} | {
        "cnpj_fundo": ID_HEADERS
    }
    raw_df = delimited.read_columns(
        files.blocks.withColumn("source_month", parse_file_month(F.col("file_path"))),
        headers,
        required=["cnpj_fundo", "dt_comptc"],
    )
    return cast_reports(raw_df)


def read_registry(files: UnpackedFiles) -> DataFrame:
    """Read landed registry files as typed rows."""
    headers = {name: [name.upper()] for name in REGISTRY_COLUMNS}
    return cast_registry(delimited.read_columns(files.blocks, headers))


def parse_file_month(path: Column) -> Column:
    """Parse the ``YYYYMM`` before the file extension as a month start date, or null if invalid."""
    year_month = F.regexp_extract(path, r"([0-9]{6})\.[^./]*\z", 1)
    return parse_date(F.regexp_replace(year_month, r"([0-9]{4})([0-9]{2})", "$1-$2-01"))


def check_report_headers(files: DataFrame) -> DataFrame:
    """Return each archive member's id column, ``usable`` flag, and missing and extra columns."""
    return _validate_headers(archives.read_headers(files))


def find_report_file_problems(files: UnpackedFiles) -> DataFrame:
    """List ``unreadable`` archives, ``unusable`` members and members with an ``unclosed_quote``."""
    detail = F.when(F.col("id_column").isNull(), "No id column").otherwise(
        "No date column"
    )
    unusable_df = _validate_headers(files.members).filter(~F.col("usable"))
    return _find_file_problems(files, unusable_df.withColumn("detail", detail))


def find_registry_file_problems(files: UnpackedFiles) -> DataFrame:
    """List unreadable or malformed registry files. A member with no id column is ``unusable``."""
    has_id = F.array_contains(
        delimited.parse_header_names(F.col("header")), ID_HEADERS[0]
    )
    return _find_file_problems(
        files, files.members.filter(~has_id).withColumn("detail", F.lit("No id column"))
    )


def _find_file_problems(files: UnpackedFiles, unusable_df: DataFrame) -> DataFrame:
    error = F.format_string("A quote in row %d is never closed", "unclosed_quote")
    dfs_by_problem = {
        "unreadable": files.unreadable.withColumnRenamed("error", "detail"),
        "unusable": unusable_df,
        "unclosed_quote": files.members.dropna(subset="unclosed_quote").withColumn(
            "detail", error
        ),
    }
    problems_df = union_by_name(
        df.withColumn("problem", F.lit(problem))
        for problem, df in dfs_by_problem.items()
    )
    return problems_df.select("file_path", "member_name", "problem", "detail")


def _validate_headers(members: DataFrame) -> DataFrame:
    header_names = F.col("names")
    id_column = delimited.first_present(header_names, ID_HEADERS)
    missing_columns = F.array_except(F.lit(_VALUE_HEADERS), header_names)
    extra_columns = F.filter(
        header_names, lambda name: ~name.isin(*ID_HEADERS, *_VALUE_HEADERS)
    )
    return members.withColumn(
        "names", delimited.parse_header_names(F.col("header"))
    ).select(
        "file_path",
        "member_name",
        id_column.alias("id_column"),
        (id_column.isNotNull() & F.array_contains(header_names, "DT_COMPTC")).alias(
            "usable"
        ),
        F.array_join(missing_columns, ",").alias("missing_columns"),
        F.array_join(extra_columns, ",").alias("extra_columns"),
    )


def _rename_and_cast(
    df: DataFrame, columns: Mapping[str, tuple[str, ColumnParser]]
) -> DataFrame:
    return df.select(
        *(name for name in df.columns if name not in columns),
        *(
            (parser(F.col(source_name)) if parser else F.col(source_name)).alias(
                target_name
            )
            for source_name, (target_name, parser) in columns.items()
        ),
    )
