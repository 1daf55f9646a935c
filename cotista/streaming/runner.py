"""Helpers to read landed files as a stream and write each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cotista.runtime import scratch_scope
from cotista.schemas import RAW
from cotista.storage.folder import Folder
from cotista.storage.store import TableStore, Transaction


@dataclass(frozen=True)
class Pace:
    """Batch size, trigger and state settings for a stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. The oldest are processed first.
        interval: Trigger interval, such as ``"5 minutes"``. If unset, the stream processes all
            available files and then stops.
        state_partitions: Number of partitions for the stream's state. Each commits one file per
            batch, and the checkpoint fixes the number at the first start.
    """

    files_per_batch: int = 10_000
    interval: str | None = None
    state_partitions: int = 8


def create_stateful_session(spark: SparkSession, config: Pace) -> SparkSession:
    """Clone the session to set the state partition count without affecting other jobs."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", config.state_partitions)
    return session


def create_file_stream_reader(spark: SparkSession, config: Pace) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age.

    By default Spark ignores files over a week older than the newest, which can skip restored files.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=config.files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )


def read_raw_stream(
    spark: SparkSession, table: str, landing_dir: str, config: Pace
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the raw table's declared schema."""
    return (
        create_file_stream_reader(spark, config)
        .schema(RAW[table].ddl)
        .parquet(landing_dir)
    )


def start_stream(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Transaction, DataFrame], None],
    config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a stream that writes each micro-batch to ``store`` with ``apply_batch``.

    On restart, Spark replays the batch it hadn't marked as complete. To keep writes idempotent,
    each commit records its batch ID and batches already in the store are skipped. The checkpoint
    is kept in the store's folder, because batch IDs are only meaningful for that checkpoint.
    """
    last_batch_key = f"last_batch_of_{name}"
    checkpoint_dir = f"_checkpoints/{name}"
    has_checkpoint = Folder(store.spark, store.path).exists(checkpoint_dir)
    if last_batch_key in store.snapshot().notes and not has_checkpoint:
        raise RuntimeError(
            f"{store.path} holds results of {name}, but its checkpoint is gone"
        )

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.transaction() as txn:
            if batch_id <= txn.notes.get(last_batch_key, -1):
                # Stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            apply_batch(txn, batch_df)
            txn.notes[last_batch_key] = batch_id

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.path}/{checkpoint_dir}")
        .foreachBatch(apply_batch_once)
        .trigger(**trigger)
        .start()
    )
