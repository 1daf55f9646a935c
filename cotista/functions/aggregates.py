"""Aggregates for amounts and returns. All combine map-side, so skewed groups are no bottleneck."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cotista.schemas import MONEY


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def last_non_null(value_col: str, *order_by: str) -> Column:
    """Return the last non-null value of a column in the given order, or null if there is none."""
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    return F.max_by(value_col, F.when(F.col(value_col).isNotNull(), sort_key))


def compound_return(rate: Column) -> Column:
    """Compound non-null rates as ``product(1 + rate) - 1``, including losses of 100% or more."""
    return F.product(1 + rate) - 1


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation: null for under two values, exactly 0 if all are equal.

    Merging partial aggregates can give a constant series a deviation of 1e-18, which would turn a
    ratio that should be null into a huge number.
    """
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    Both columns must be null on the same rows.
    """
    stddev_product = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_samp(x, y), stddev_product),
    )


def regression_slope(y: Column, x: Column) -> Column:
    """Return the OLS slope of ``y`` on ``x``, with intercept, or null if ``x`` is constant."""
    return F.when(has_multiple_values(x), F.regr_slope(y, x))


def has_multiple_values(value: Column) -> Column:
    """Check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)
