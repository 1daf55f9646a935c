"""Time-series operators for long-format tables of entity, time and value."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotista.functions.aggregates import last_non_null
from cotista.operators.columns import union_by_name
from cotista.operators.skew import sorted_slices
from cotista.runtime import materialize

# Maps each output column name to its aggregate function and input expression.
AggregateSpecs = Mapping[str, tuple[Callable[[str], Column], Column]]


def with_daily_return(
    df: DataFrame, entity_col: str, order: Sequence[str], price: str, hot: Collection
) -> DataFrame:
    """Add ``daily_return``, the relative change in ``price`` from the entity's previous row.

    Rows are sorted by ``order``. A null price is forward-filled, so it gives a return of 0 and the
    next return spans the gap. The return is null until a previous price exists, and after a price
    of 0.
    """
    previous_price = F.col("_previous")
    daily_return = F.try_divide(F.coalesce(price, previous_price), previous_price) - 1
    lagged = with_previous_value(df, entity_col, order, price, "_previous", hot)
    return lagged.withColumn("daily_return", daily_return).drop("_previous")


def with_previous_value(
    df: DataFrame,
    entity_col: str,
    order: Sequence[str],
    value: str,
    name: str,
    hot: Collection,
) -> DataFrame:
    """Add the entity's last non-null ``value`` before each row. ``entity_col`` must not be null.

    ``hot`` is the result of :func:`~cotista.operators.skew.find_hot_keys`, ideally computed before
    any expensive parsing. Usually there are no hot keys, and this is a single window whose
    partitioning downstream steps on the same key can reuse. Rows with hot keys are
    range-partitioned into slices instead.
    """
    previous_value = _last_non_null_before(value, [entity_col], order)
    if not hot:
        return df.withColumn(name, previous_value)
    is_hot = F.col(entity_col).isin(*hot)
    hot_df = _with_previous_value_sliced(
        df.filter(is_hot), entity_col, order, value, name
    )
    return df.filter(~is_hot).withColumn(name, previous_value).unionByName(hot_df)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: AggregateSpecs,
    spread: bool,
    then: AggregateSpecs | None = None,
) -> DataFrame:
    """Add running sums, minima or maxima over each group's preceding rows; null if there are none.

    Expressions in ``then`` may reference the outputs of ``specs``, and both share one sort. Set
    ``spread`` for rows with hot keys to range-partition their groups into slices. Otherwise this
    is a window whose partitioning downstream steps on the same keys can reuse.
    """
    if not spread:
        result = _with_running_aggregates(
            _with_aggregate_inputs(df, specs), keys, order, specs
        )
        return (
            _with_running_aggregates(
                _with_aggregate_inputs(result, then), keys, order, then
            )
            if then
            else result
        )
    result = _aggregate_across_slices(sorted_slices(df, [*keys, *order]), keys, specs)
    if then:
        result = _aggregate_across_slices(materialize(result), keys, then)
    return result.drop("_slice", "_row")


def return_index(rate: str, entity_col: str, time_col: str) -> Column:
    """Return the entity's base-100 cumulative return index to 6 decimals; a null rate counts as 0.

    Intended for tables with one row per entity and period, where the number of periods bounds the
    window size.
    """
    window = (
        Window.partitionBy(entity_col)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.bround(F.product(1 + F.coalesce(rate, F.lit(0.0))).over(window) * 100, 6)


def previous_month_value(value: str, entity_col: str) -> Column:
    """Return the entity's ``value`` for the month before ``month_start``, or null if missing."""
    window = Window.partitionBy(entity_col).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag(value).over(window))


def _with_previous_value_sliced(
    df: DataFrame, entity_col: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the previous non-null value within each slice, falling back to earlier slices' last."""
    slices = sorted_slices(df, [entity_col, *order])
    opening_values = (
        slices.groupBy(entity_col, "_slice")
        .agg(last_non_null(value, "_row").alias("_closing"))
        .select(
            entity_col,
            "_slice",
            _last_non_null_before("_closing", [entity_col], ["_slice"]).alias(
                "_opening"
            ),
        )
    )
    return (
        slices.withColumn(
            name, _last_non_null_before(value, [entity_col, "_slice"], ["_row"])
        )
        .join(opening_values, [entity_col, "_slice"], "left")
        .select(*df.columns, F.coalesce(name, "_opening").alias(name))
    )


def _aggregate_across_slices(
    slices: DataFrame, keys: Sequence[str], specs: AggregateSpecs
) -> DataFrame:
    """Compute running aggregates per slice, seeded by an extra row that covers earlier slices."""
    inputs = _with_aggregate_inputs(slices, specs)
    slice_aggregates = inputs.groupBy(*keys, "_slice").agg(
        *(specs[name][0](name).alias(name) for name in specs)
    )
    seeded = union_by_name(
        [inputs, _with_running_aggregates(slice_aggregates, keys, ["_slice"], specs)]
    )
    result = _with_running_aggregates(seeded, [*keys, "_slice"], ["_row"], specs)
    return result.filter(F.col("_row").isNotNull())


def _with_aggregate_inputs(df: DataFrame, specs: AggregateSpecs) -> DataFrame:
    return df.withColumns({name: expr for name, (_, expr) in specs.items()})


def _with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], specs: AggregateSpecs
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns({name: specs[name][0](name).over(window) for name in specs})


def _last_non_null_before(
    value: str, keys: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value, ignorenulls=True).over(window)
