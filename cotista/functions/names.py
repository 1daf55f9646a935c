"""Validation of public fund display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A company ID (CNPJ), which the registry sometimes contains in place of a name.
_CNPJ_PATTERN = r"\A[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}\z"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def invalid_name_reason(name: Column, fund_id: Column) -> Column:
    """Return ``no_name`` or ``name_is_id`` for an invalid fund name, or null for a valid one."""
    stripped = strip_whitespace(name)
    is_id = (stripped == strip_whitespace(fund_id)) | stripped.rlike(_CNPJ_PATTERN)
    return F.when(name.isNull() | (stripped == ""), "no_name").when(is_id, "name_is_id")
