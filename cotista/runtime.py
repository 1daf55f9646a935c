"""Spark runtime helpers: shared scratch storage, lineage truncation and concurrent actions."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cotista.storage.folder import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_DEFAULT_MAX_OPEN_FILES = 64
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROWS_PER_TASK = 1_000_000


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder inside the shared folder of ``spark.checkpoint.dir``.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cotista-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/cotista/{sc.applicationId}/{purpose}-{uuid.uuid4().hex}"


class _ScratchFolder(Folder):
    """A uniquely named directory for one intermediate result. The library deletes nothing else."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "step"))

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.delete(self._root, True)


_active_scope: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "open_scope", default=None
)


def materialize(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    This truncates the lineage, protects against executor loss and gives Spark accurate size
    statistics, so a join broadcasts the result if it is small and shuffles it otherwise. The files
    are kept until the enclosing :func:`scratch_scope` exits or, without one, the application ends.
    Use ``rows_per_file`` to limit how much one task reads back when rows are very large.
    """
    spark = df.sparkSession
    folder = _ScratchFolder(spark)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder.path)
    if (scope := _active_scope.get()) is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return spark.read.schema(df.schema).parquet(folder.path)


def write_and_count(
    df: DataFrame, write: Callable[[DataFrame], Result]
) -> tuple[Result, int]:
    """Call ``write`` on ``df`` and return its result and the row count observed while writing."""
    observation = Observation()
    result = write(df.observe(observation, F.count("*").alias("rows")))
    return result, observation.get["rows"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's materialized data on exit, so long-running jobs don't accumulate it."""
    folders: list[_ScratchFolder] = []
    token = _active_scope.set(folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    A chain of materialized steps never rereads them, so it needs disk for only one step at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY, "false")
    if previous_value == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, so tasks stream rows into one open file per partition.

    By default, a task buffers all its rows uncompressed to sort them by partition before writing.
    A task that exceeds the open file limit still sorts its remaining rows. If the session already
    sets a limit, it is left unchanged.
    """
    if int(spark.conf.get(_MAX_OPEN_FILES_KEY)) > 0:
        yield
        return
    spark.conf.set(_MAX_OPEN_FILES_KEY, _DEFAULT_MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_OPEN_FILES_KEY)


@contextmanager
def tasks_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Scale scan and shuffle partition counts with ``rows`` to keep task sizes bounded.

    Spark splits scans by compressed size and uses a fixed number of shuffle partitions, but hash
    tables and sorts grow with the row count. Higher session settings are left unchanged.
    """
    min_partitions = math.ceil(rows / _ROWS_PER_TASK)
    current_counts = {
        _MIN_SCAN_PARTITIONS_KEY: int(
            spark.conf.get(_MIN_SCAN_PARTITIONS_KEY, None) or get_core_count(spark)
        ),
        _SHUFFLE_PARTITIONS_KEY: get_shuffle_partitions(spark),
    }
    previous_conf = {
        key: spark.conf.get(key, None)
        for key, count in current_counts.items()
        if count < min_partitions
    }
    for key in previous_conf:
        spark.conf.set(key, min_partitions)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Use it as an explicit partition count for compute-heavy rows that AQE must not coalesce by size.
    """
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def get_core_count(spark: SparkSession) -> int:
    """Return the cluster's core count, or ``spark.default.parallelism`` if it is set."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs don't leave executors idle.

    Results are returned in the order of ``items``. On error, pending actions are cancelled.
    """
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
