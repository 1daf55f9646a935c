"""Directory layout of the data lake that the jobs write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from cotista.runtime import new_scratch_path
from cotista.storage.folder import Folder
from cotista.storage.store import TableStore


class Lake:
    """A root folder with one table store per layer. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or new_scratch_path(spark, "lake")).rstrip("/")

    def store(self, name: str) -> TableStore:
        return TableStore(self.spark, f"{self.path}/{name}")

    @property
    def bronze(self) -> TableStore:
        """Landed files, unpacked and typed."""
        return self.store("bronze")

    @property
    def silver(self) -> TableStore:
        """Cleaned rows at the grain of their source."""
        return self.store("silver")

    @property
    def gold(self) -> TableStore:
        """Dimensions, facts and marts."""
        return self.store("gold")

    @property
    def quality(self) -> TableStore:
        """Quarantined rows and reports of unreadable input."""
        return self.store("quality")

    @property
    def dashboard(self) -> TableStore:
        """Datasets for the dashboard charts."""
        return self.store("dashboard")

    @property
    def csv_export(self) -> Lake:
        """CSV exports of the layers, stored alongside the Parquet ones."""
        return Lake(self.spark, f"{self.path}/csv")

    def expirable_folders(
        self, keep_versions: int = 1, warehouses: Iterable[str] = ()
    ) -> list[str]:
        """List data folders that no retained version of any store references. Deletes nothing.

        Files referenced by the lake's own warehouse are protected; pass any external ``warehouses``
        loaded from this lake to protect theirs too. Call this only while no job is writing.
        """
        stores = [
            lake.store(name)
            for lake in (self, self.csv_export)
            for name in Folder(self.spark, lake.path).subfolders(".")
        ]
        stores = [store for store in stores if store.latest_version()]
        all_stores = [*stores, *(TableStore(self.spark, path) for path in warehouses)]
        retained = [
            snapshot for store in all_stores for snapshot in store.recent(keep_versions)
        ]
        return [
            folder
            for store in stores
            for folder in store.unused_folders(keep_versions, retained)
        ]

    def new_model_dir(self, name: str) -> str:
        """Return a unique path for a new model version, so earlier versions stay usable."""
        return f"{self.path}/models/{name}/{uuid.uuid4().hex}"

    @property
    def default_warehouse(self) -> str:
        return f"{self.path}/warehouse"
