"""Parsing of semicolon-delimited records using each source member's own header.

Spark's CSV reader applies a single header to all files in a scan, and would silently misalign
files with different columns. This module resolves each requested column by name per member.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.sources.archives import QUOTED_PART_PATTERN

_FIELD_PATTERN = rf"({QUOTED_PART_PATTERN}[^;]*+);"
_BLOCK_COLUMNS = ("file_path", "member_name", "header", "rows_before", "records")


def parse_header_names(header: Column) -> Column:
    """Parse a header into column names. An empty member's null header gives an empty array."""
    return F.coalesce(_fields(header), F.array().cast("array<string>"))


def first_present(names: Column, candidates: Sequence[str]) -> Column:
    """Return the first of ``candidates`` found in ``names``, or null if there is no match."""
    return F.coalesce(
        *(F.when(F.array_contains(names, name), name) for name in candidates)
    )


def read_columns(
    blocks: DataFrame,
    columns: Mapping[str, Sequence[str]],
    required: Sequence[str] = (),
) -> DataFrame:
    """Parse each record into ``file_path``, ``member_name``, ``row_no`` and string ``columns``.

    Args:
        blocks: Record blocks from :func:`cotista.sources.archives.unpack`. Any columns added
            by the caller are copied to each record.
        columns: Maps each output column to its candidate header names, in priority order.
            Missing columns and empty or missing fields become null.
        required: Output columns that must be found in a member's header, or it is skipped.
    """
    header_names = F.col("_names")
    column_indexes = {
        f"_{column}_at": F.array_position(
            header_names, first_present(header_names, candidates)
        ).cast("int")
        - 1
        for column, candidates in columns.items()
    }
    indexed_blocks = blocks.withColumn(
        "_names", parse_header_names(F.col("header"))
    ).withColumns(column_indexes)
    for column in required:
        indexed_blocks = indexed_blocks.filter(F.col(f"_{column}_at").isNotNull())
    records = indexed_blocks.select(
        "*", F.posexplode("records").alias("_offset", "_record")
    )
    return records.withColumn("_fields", _fields(F.col("_record"))).select(
        "file_path",
        "member_name",
        (F.col("rows_before") + F.col("_offset") + 1).alias("row_no"),
        *(name for name in blocks.columns if name not in _BLOCK_COLUMNS),
        *(
            F.nullif(F.get("_fields", f"_{name}_at"), F.lit("")).alias(name)
            for name in columns
        ),
    )


def _fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records have no quotes and use a plain split."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(_FIELD_PATTERN)
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ";"))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
