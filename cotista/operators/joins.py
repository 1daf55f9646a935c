"""Skew-tolerant joins for row-level facts, where one key may hold a large share of the rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotista.operators.skew import find_hot_keys_by_column
from cotista.runtime import materialize

# Salt buckets are hash-partitioned, so each must be well below a task's load to balance evenly.
_SALTS_PER_LOAD = 8


def lookup_join(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], hot_rows: int | None = None
) -> DataFrame:
    """Left-join dimensions of any size, given as a mapping from join key to DataFrame.

    Hot keys are salted: their fact rows are distributed across salt buckets, and their dimension
    rows are replicated to each bucket. The salt is a hash of the row's values and partition id, so
    duplicate rows are distributed too, and the assignment is deterministic across task retries.
    """
    hot_keys_by_column = find_hot_keys_by_column(facts, list(dimensions), hot_rows)
    row_hash = F.hash(F.spark_partition_id(), *facts.columns)
    joined = (
        facts.withColumn("_draw", row_hash)
        if any(hot_keys_by_column.values())
        else facts
    )
    for key, dimension in dimensions.items():
        if hot_keys := hot_keys_by_column[key]:
            num_salts = _piece_count(F.col(key), hot_keys)
            salted = joined.withColumn("_salt", F.pmod("_draw", num_salts))
            replicated = dimension.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            joined = salted.join(replicated, [key, "_salt"], "left").drop("_salt")
        else:
            joined = joined.join(dimension, key, "left")
    return joined.drop("_draw")


def as_of_join(
    events: DataFrame,
    observations: DataFrame,
    key: str,
    event_date_col: str,
    observation_date_col: str,
    horizon: date,
) -> DataFrame:
    """Join each event to its key's latest observation on or before its date, with no age limit.

    ``observations`` must have one row per key and day, none after ``horizon``. Observations are
    forward-filled daily, which turns the range condition into an equi-join against at most
    keys x days rows. The events are never sorted or partitioned by key alone.
    """
    window = Window.partitionBy(key).orderBy(observation_date_col)
    valid_to = F.coalesce(
        F.date_sub(F.lead(observation_date_col).over(window), 1), F.lit(horizon)
    )
    daily_observations = materialize(
        observations.withColumn("_day", valid_to).withColumn(
            "_day", F.explode(F.sequence(observation_date_col, "_day"))
        )
    )
    lookup_date = F.when(F.col(event_date_col) > horizon, F.lit(horizon)).otherwise(
        F.col(event_date_col)
    )
    return (
        events.withColumn("_day", lookup_date)
        .join(daily_observations, [key, "_day"], "left")
        .drop("_day")
    )


def _piece_count(key: Column, hot_keys: Mapping[Hashable, float]) -> Column:
    """Return the number of salt buckets, which scales with a hot key's load and is 1 otherwise.

    Counts are rounded up to a power of two to limit the number of ``when`` branches.
    """
    keys_by_salt_count = defaultdict(list)
    for value, load in hot_keys.items():
        keys_by_salt_count[2 ** math.ceil(math.log2(load * _SALTS_PER_LOAD))].append(
            value
        )
    cases = [
        F.when(key.isin(values) | (key.isNull() & F.lit(None in values)), num_salts)
        for num_salts, values in keys_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1))
