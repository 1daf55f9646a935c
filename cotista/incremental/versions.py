"""Publish and diff numbered versions of the monthly flow mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.storage.store import TableStore

FLOW_MART = "gold_internal_flows_monthly"
_KEY_COLUMNS = ["month_start", "fund_key"]


def publish_flow_mart(store: TableStore, mart: DataFrame) -> int:
    """Publish a new version, which becomes the default for readers, and return its number."""
    return store.publish({FLOW_MART: mart}).version


def diff_flow_mart_versions(
    store: TableStore, old_version: int, new_version: int | None = None
) -> DataFrame:
    """Return the rows added, changed or removed between two versions.

    ``new_version`` defaults to the latest version.
    """

    def read_metrics(version: int | None, prefix: str) -> DataFrame:
        return store.read(FLOW_MART, version).select(
            *_KEY_COLUMNS,
            F.col("net_flow_amount").alias(f"{prefix}_net_flow"),
            F.col("transaction_count").alias(f"{prefix}_count"),
        )

    is_same_flow = F.equal_null("old_net_flow", "new_net_flow")
    is_unchanged = is_same_flow & F.equal_null("old_count", "new_count")
    change_type = (
        F.when(F.col("old_count").isNull(), "added")
        .when(F.col("new_count").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        read_metrics(old_version, "old")
        .join(read_metrics(new_version, "new"), _KEY_COLUMNS, "full")
        .filter(~is_unchanged)
        .withColumn("change", change_type)
        .select(
            *_KEY_COLUMNS,
            "change",
            "old_net_flow",
            "new_net_flow",
            "old_count",
            "new_count",
        )
    )
