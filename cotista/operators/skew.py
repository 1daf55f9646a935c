"""Utilities for detecting and handling data skew, where a key has too many rows for one task."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.runtime import materialize

# Session config for the row count one task handles comfortably. Smaller keys aren't worth splitting.
HOT_KEY_ROWS_CONF = "spark.cotista.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 250_000
# Expected sample size for a key at the hot-key threshold, which estimates its size to about 6%.
_PROBED_ROWS = 250
# Minimum fraction of the table for a key to be hot, which caps the hot-key count at its inverse.
_HOT_KEY_FRACTION = 1e-4

KeyLoads = dict[Hashable, float]


def find_hot_keys(df: DataFrame, key: str, limit: int | None = None) -> KeyLoads:
    """Map each hot value of ``key``, including null, to its row count as a multiple of the limit.

    Counts are estimated from a sample, so the shuffle is minimal. The estimate only determines how
    a key's rows are processed and never drops any. ``limit`` overrides the session config.
    """
    return find_hot_keys_by_column(df, [key], limit)[key]


def find_hot_keys_by_column(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> dict[str, KeyLoads]:
    """Return the :func:`find_hot_keys` result for several columns in a single scan."""
    limit = limit or int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
    sample_fraction = min(1.0, _PROBED_ROWS / limit)
    key_name = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys)).alias(
        "_column"
    )
    grouped_sample = (
        df.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupingSets([[key] for key in keys], *keys)
    )
    loads = grouped_sample.agg(
        key_name, (F.count("*") / (sample_fraction * limit)).alias("_load")
    )
    load_threshold = loads.select(
        F.greatest(F.sum("_load") / len(keys) * _HOT_KEY_FRACTION, F.lit(1))
    ).scalar()
    hot_keys = loads.filter(F.col("_load") > load_threshold).collect()
    return {
        key: {row[key]: row["_load"] for row in hot_keys if row["_column"] == key}
        for key in keys
    }


def sorted_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` into range partitions (slices) of similar size, regardless of value distribution.

    ``_slice`` is the partition id, in sort order. ``_row`` increases with the sort order and is
    consecutive within a slice. Spark samples the range boundaries, so the result is materialized:
    every downstream step and retry must see the same slices.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
