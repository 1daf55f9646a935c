"""Display formatting in Brazilian notation. All rounding is to two decimals, half to even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abbreviations for large amounts, largest first.
MONEY_UNITS = {"tri": 10**12, "bi": 10**9, "mi": 10**6, "mil": 10**3}


def format_brl(amount: Column) -> Column:
    """``R$ -1.234.567,89``; null prints as zero."""
    formatted = F.format_number(F.coalesce(amount, F.lit(0)), 2)
    return F.concat(F.lit("R$ "), F.translate(formatted, ",.", ".,"))


def format_brl_compact(amount: Column) -> Column:
    """Format an amount as ``R$ -1,23 mi``.

    The unit is chosen before rounding, and amounts under 1,000 have no unit suffix.
    """
    meets_threshold = {
        unit: F.abs(amount) >= threshold for unit, threshold in MONEY_UNITS.items()
    }
    divisor = F.coalesce(
        *(F.when(meets_threshold[unit], MONEY_UNITS[unit]) for unit in meets_threshold),
        F.lit(1),
    )
    suffix = F.coalesce(
        *(F.when(meets_threshold[unit], f" {unit}") for unit in meets_threshold),
        F.lit(""),
    )
    return F.concat(format_brl(amount.cast("double") / divisor), suffix)


def format_pct(fraction: Column) -> Column:
    """Format a fraction as ``12,34%``, without thousands separators and treating null as zero."""
    formatted = F.format_number(F.coalesce(fraction, F.lit(0.0)) * 100, 2)
    return F.concat(F.translate(formatted, ".,", ","), F.lit("%"))


def city_label(city: Column | str, state: Column | str) -> Column:
    """Return ``city - state``, or null if either is null."""
    return F.concat(city, F.lit(" - "), state)
