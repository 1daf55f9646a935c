"""Write derived tables to the silver and gold layers."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.functions.dates import date_key, in_period, year_from_key
from cotista.plans.tables import Tables
from cotista.runtime import run_concurrently, tasks_sized_for, writing_unsorted
from cotista.schemas import GOLD, SILVER
from cotista.settings import Period, Settings
from cotista.storage.lake import Lake
from cotista.storage.store import Snapshot

log = logging.getLogger(__name__)

# The date column of each table that grows daily. These tables are partitioned by the year of that
# column.
_DAY_COLUMNS = {
    "silver_internal_transactions": "transaction_date",
    "silver_cvm_fund_daily": "date",
    "fact_transactions": "date_key",
}
# Mistyped dates can span thousands of years. Years outside this range share one partition, so a
# task never exceeds its open file limit, which would force it to buffer and sort its rows.
_PARTITIONED_YEARS = range(1990, 2050)
_OTHER_YEARS_PARTITION = 0


@dataclass(frozen=True)
class PublishedTables:
    """Per-layer snapshots of the tables written by one run."""

    silver: Snapshot
    gold: Snapshot

    def __getitem__(self, name: str) -> DataFrame:
        return (self.silver if name in self.silver else self.gold)[name]


def publish_tables(
    lake: Lake,
    names: Collection[str],
    raw_dir: str | None = None,
    settings: Settings | None = None,
    given: Mapping[str, DataFrame] | None = None,
    file_format: str = "parquet",
) -> PublishedTables:
    """Build the named silver and gold tables and overwrite them in their layers.

    With Parquet, each table is computed once and downstream tables read its files. Independent
    tables are written concurrently. Neither layer is committed until every table is written, and
    other tables are unchanged. The task count scales with the input to bound per-task memory.
    """
    unknown_names = sorted(set(names) - SILVER.keys() - GOLD.keys())
    if unknown_names:
        raise ValueError(f"Not silver or gold tables: {', '.join(unknown_names)}")

    with lake.gold.transaction() as gold, lake.silver.transaction() as silver:

        def write_table(name: str, df: DataFrame) -> DataFrame:
            if name not in names:
                return df
            log.info("Writing %s", name)
            layer = silver if name in SILVER else gold
            if file_format == "csv":
                layer.replace(name, df, file_format)
                # CSV reads empty strings back as null, which would change downstream tables.
                return df
            date_column = _DAY_COLUMNS.get(name)
            return layer.replace(
                name, df, file_format, date_column and _year_partition(date_column)
            )

        tables = Tables(
            lake.spark, raw_dir, settings, given, keep=write_table, together=names
        )
        with writing_unsorted(lake.spark), tasks_sized_for(
            lake.spark, tables.input_rows(names)
        ):
            run_concurrently(lake.spark, lambda name: tables[name], names)
    return PublishedTables(silver.only(names), gold.only(names))


def read_period(layer: Snapshot, name: str, period: Period) -> DataFrame:
    """Read a daily table's rows within the period, pruning year partitions before file listing."""
    years = list(range(period.start.year, period.end.year + 1))
    if any(year not in _PARTITIONED_YEARS for year in years):
        years.append(_OTHER_YEARS_PARTITION)
    df = layer.read(name, years if layer.partitions(name) else None)
    date_column = _DAY_COLUMNS[name]
    if date_column != "date_key":
        return df.filter(in_period(F.col(date_column), period))
    return df.filter(
        F.col(date_column).between(
            date_key(F.lit(period.start)), date_key(F.lit(period.end))
        )
    )


def _year_partition(date_column: str) -> Column:
    year = (
        year_from_key(F.col(date_column))
        if date_column == "date_key"
        else F.year(date_column)
    )
    is_in_range = year.between(_PARTITIONED_YEARS[0], _PARTITIONED_YEARS[-1])
    return F.when(is_in_range, year).otherwise(_OTHER_YEARS_PARTITION)
