"""Version comparisons exposed as named queries over a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotista.incremental.versions import (
    FLOW_MART,
    diff_flow_mart_versions,
    publish_flow_mart,
)
from cotista.plans.tables import Tables
from cotista.storage.lake import Lake

LAST_CLOSING = date(2025, 12, 31)


def flow_mart_versions(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    closing: date = LAST_CLOSING,
) -> DataFrame:
    """Publish the flow mart as of the closing date and as of now, and diff the two versions."""
    current_tables = Tables(spark, raw_dir)
    closing_transactions = current_tables["internal_transactions"].filter(
        F.col("export_date") <= closing
    )
    closing_tables = Tables(
        spark, raw_dir, given={"internal_transactions": closing_transactions}
    )
    store = Lake(spark, lake_dir).store("flow_mart_versions")
    old_version = publish_flow_mart(store, closing_tables[FLOW_MART])
    new_version = publish_flow_mart(store, current_tables[FLOW_MART])
    return diff_flow_mart_versions(store, old_version, new_version)
