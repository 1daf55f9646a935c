"""Incremental load of newly landed archives into the daily fund table and monthly fund mart."""

from __future__ import annotations

from pyspark.sql import functions as F

from cotista.incremental.fund_days import FUND_DAYS, upsert_fund_days
from cotista.incremental.fund_mart import recompute_months
from cotista.jobs import ingest
from cotista.plans import silver
from cotista.runtime import scratch_scope
from cotista.storage.lake import Lake
from cotista.storage.merge import append_and_compact
from cotista.storage.store import TableStore

REJECTED_REPORTS = "rejected_reports"

_LAST_APPLIED_RUN = "last_applied_run"


@scratch_scope()
def load_deliveries(lake: Lake, reports_dir: str, registry_dir: str) -> TableStore:
    """Ingest newly landed files and upsert them into the lake's ``current_funds`` store.

    For each fund and date, the last filing by file, archive member and row is kept, regardless of
    arrival order. Rows with a null fund or date are quarantined. All three tables and the last
    applied ingestion run are committed atomically, so an interrupted job neither loses nor
    duplicates a delivery.
    """
    ingest.ingest_reports(lake.bronze, reports_dir)
    store = lake.store("current_funds")
    with store.transaction() as txn:
        last_applied_run = txn.notes.get(_LAST_APPLIED_RUN, 0)
        if last_applied_run == ingest.get_last_ingest_run(lake.bronze.snapshot()):
            return store
        ingest.ingest_registry(lake.bronze, registry_dir)
        bronze = lake.bronze.snapshot()
        new_reports_df = ingest.read_reports_after_run(bronze, last_applied_run)
        reason = F.when(F.col("fund_cnpj").isNull(), "no_fund_id").otherwise(
            "invalid_date"
        )
        rejected_df = new_reports_df.filter("fund_cnpj IS NULL OR date IS NULL")
        append_and_compact(
            txn, REJECTED_REPORTS, rejected_df.withColumn("reason", reason)
        )
        upsert_fund_days(txn, new_reports_df)
        registry_df = silver.registry(bronze[ingest.REGISTRY])
        recompute_months(
            txn, FUND_DAYS, silver.filter_valid_reports(new_reports_df), registry_df
        )
        txn.notes[_LAST_APPLIED_RUN] = ingest.get_last_ingest_run(bronze)
    return store
