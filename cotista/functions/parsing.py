"""Strict parsers for date and number strings. Invalid values become null.

Spark's casts accept values that the source formats don't allow (``NaN``, ``1d``, ``2024-3``), so
each parser validates the format first. Leading and trailing spaces are ignored; any other
whitespace makes the value invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cotista.schemas import MONEY

_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_DAY_FIRST_DATE_PATTERN = r"\A *([0-9]{2})/([0-9]{2})/([0-9]{4}) *\z"
# Limit the integer part to 308 significant digits so that no value overflows a double.
_NUMBER_PATTERN = r"\A *[+-]?0*[0-9]{1,308}(?:[.,][0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:[.,]0+)? *\z"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid calendar date in ``DD/MM/YYYY`` format."""
    iso_text = F.regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), parse_date(iso_text))


def parse_local_day(timestamp_text: Column) -> Column:
    """Parse the local date of an ISO timestamp, ignoring its UTC offset."""
    return parse_date(F.substring(timestamp_text, 1, 10))


def parse_number(text: Column) -> Column:
    """Parse a double with a dot or comma as decimal separator and no thousands separator."""
    return _cast_number(text, "double")


def parse_money(text: Column) -> Column:
    """Parse a BRL amount, rounding to cents with ties away from zero."""
    return _cast_number(text, MONEY)


def parse_count(text: Column) -> Column:
    """Parse an integer value: ``4.0`` becomes 4, and ``7.5`` is invalid."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def _cast_number(text: Column, data_type: str) -> Column:
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast(data_type),
    )
