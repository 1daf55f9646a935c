"""Merge batches into keyed tables, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.operators.dedupe import keep_first_row, keep_latest_row
from cotista.runtime import materialize, scratch_scope
from cotista.storage.store import Transaction, row_source_folder

# Maximum data folders per partition before compaction. Also bounds the size of commit files.
_MAX_WRITES_PER_PARTITION = 16
# Maximum number of keys to broadcast. Larger key sets use a shuffle join.
_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per ``key``.

    ``partition_sql`` is an integer expression with bounded cardinality. It must have the same
    value for all versions of a row, and can't be changed once the table contains data.
    """

    name: str
    key: list[str]
    partition_sql: str

    @property
    def partition(self) -> Column:
        return F.expr(self.partition_sql)

    @property
    def lacks_key(self) -> Column:
        return reduce(or_, (F.col(name).isNull() for name in self.key))

    def partitions_of(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select(self.partition).distinct().collect()]


@scratch_scope()
def merge(
    pending: Transaction,
    table: KeyedTable,
    rows: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by ``rows`` with ``combine(existing rows, rows)``.

    ``rows`` must have the table's columns and one row per key. The first batch is written as is.
    """
    if table.name not in pending:
        pending.append(table.name, rows, table.partition)
        return
    rows = materialize(rows)
    affected_partitions = table.partitions_of(rows)
    merged_df = combine(pending.read(table.name, affected_partitions), rows).select(
        *rows.columns
    )
    pending.append(
        table.name, merged_df, table.partition, replacing=affected_partitions
    )


def upsert_rows(pending: Transaction, table: KeyedTable, rows: DataFrame) -> None:
    """Upsert ``rows`` by key, replacing matching rows unconditionally and inserting the rest."""

    def overwrite(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return existing_df.join(incoming_df, table.key, "left_anti").unionByName(
            incoming_df
        )

    merge(pending, table, rows, overwrite)


@scratch_scope()
def upsert(
    pending: Transaction, table: KeyedTable, rows: DataFrame, *version: str
) -> None:
    """Upsert the latest row per key by the ``version`` columns, regardless of batch boundaries.

    Only keys and versions are compared at first. New and updated rows are then appended, and only
    the data folders that contain an outdated row are rewritten. Their remaining rows are written
    separately from the batch, so a later update doesn't have to rewrite both. Replaying a batch
    is a no-op. ``rows`` is evaluated several times and must be deterministic.
    """
    if table.name not in pending:
        pending.append(
            table.name, keep_latest_row(rows, table.key, version), table.partition
        )
        return
    keys_df = materialize(_compare_versions(pending, table, rows, version))
    is_change = F.col("_wins")
    is_stored = F.col("_write").isNotNull()
    has_conflict = is_stored | F.col("_repeated")
    is_update = is_stored & is_change
    change_count, conflict_count, update_count, outdated_folders = keys_df.agg(
        F.count_if(is_change),
        F.count_if(has_conflict),
        F.count_if(is_update),
        F.collect_set(F.when(is_update, F.col("_write"))),
    ).first()
    if not change_count:
        return

    def select_keys(condition: Column, broadcast: bool) -> DataFrame:
        selected_df = keys_df.filter(condition).select(*table.key)
        return F.broadcast(selected_df) if broadcast else selected_df

    if outdated_folders:
        can_broadcast = update_count <= _BROADCAST_KEYS
        updated_keys_df = select_keys(is_update, can_broadcast)
        pending.filter_writes(
            table.name,
            set(outdated_folders),
            lambda existing_df: existing_df.join(
                updated_keys_df, table.key, "left_anti"
            ),
            table.partition,
            rebalance=not can_broadcast,
        )
    if conflict_count <= _BROADCAST_KEYS:
        # Rows with a new, unique key skip the deduplication shuffle. Null keys never match in a
        # join, so those rows are handled separately.
        conflict_keys_df = select_keys(has_conflict, broadcast=True)
        unique_df = rows.join(conflict_keys_df, table.key, "left_anti").filter(
            ~table.lacks_key
        )
        conflicts_df = rows.join(
            select_keys(has_conflict & is_change, broadcast=True),
            table.key,
            "left_semi",
        )
        latest_df = keep_latest_row(
            conflicts_df.unionByName(rows.filter(table.lacks_key)), table.key, version
        )
        changes_df = unique_df.unionByName(latest_df)
    else:
        stale_keys_df = select_keys(~is_change, broadcast=False)
        changes_df = keep_latest_row(rows, table.key, version).join(
            stale_keys_df, table.key, "left_anti"
        )
    pending.append(table.name, changes_df.select(*rows.columns), table.partition)


def _compare_versions(
    pending: Transaction, table: KeyedTable, rows: DataFrame, version: Sequence[str]
) -> DataFrame:
    """Compare incoming and stored versions, returning one row per key in the batch.

    ``_repeated`` flags keys duplicated within the batch, ``_write`` is the data folder of the
    stored row, if any, and ``_wins`` flags keys that are new or newer than the stored row.
    """
    incoming_df = rows.groupBy(*table.key).agg(
        F.max(F.struct(*version)).alias("_version"),
        (F.count("*") > 1).alias("_repeated"),
    )
    leading_key = F.col(table.key[0])
    ranges_df = materialize(
        rows.groupBy(table.partition.alias("_part")).agg(
            F.min(leading_key).alias("_lowest"), F.max(leading_key).alias("_highest")
        )
    )
    folders = pending.stored[table.name].folders
    partitions = [
        part for (part,) in ranges_df.select("_part").collect() if str(part) in folders
    ]
    if not partitions:
        new_key_columns = {"_write": F.lit(None).cast("string"), "_wins": F.lit(True)}
        return incoming_df.drop("_version").withColumns(new_key_columns)
    existing_df = pending.read(table.name, partitions).withColumn(
        "_write", row_source_folder()
    )
    # Stored keys outside the batch's per-partition range can't match; prune them before shuffling.
    in_range = leading_key.between(F.col("_lowest"), F.col("_highest"))
    pruned_df = existing_df.join(
        F.broadcast(ranges_df), (table.partition == F.col("_part")) & in_range, "semi"
    )
    versions_df = pruned_df.select(
        *table.key, F.struct(*version).alias("_stored_version"), "_write"
    )
    is_change = F.col("_write").isNull() | (
        F.col("_version") > F.col("_stored_version")
    )
    joined_df = incoming_df.join(versions_df, table.key, "left")
    return joined_df.select(*table.key, "_repeated", "_write", is_change.alias("_wins"))


def insert_new(
    pending: Transaction, table: KeyedTable, rows: DataFrame, order: list[str]
) -> DataFrame:
    """Insert the first row by ``order`` for each new key, and return the inserted rows."""
    inserts_df = keep_first_row(rows, table.key, order)
    if table.name in pending:
        existing_df = pending.read(table.name, table.partitions_of(rows))
        inserts_df = inserts_df.join(existing_df, table.key, "left_anti").select(
            *rows.columns
        )
    return pending.append(table.name, inserts_df, table.partition)


def compact(
    pending: Transaction, table: KeyedTable, max_writes: int = _MAX_WRITES_PER_PARTITION
) -> None:
    """Compact the small files in partitions that have more than ``max_writes`` data folders."""
    folders = pending.stored[table.name].folders
    fragmented = [
        int(part) for part, writes in folders.items() if len(writes) > max_writes
    ]
    if fragmented:
        rows = pending.read(table.name, fragmented)
        pending.append(table.name, rows, table.partition, replacing=fragmented)


def append_and_compact(
    pending: Transaction,
    name: str,
    rows: DataFrame,
    max_writes: int = _MAX_WRITES_PER_PARTITION,
) -> None:
    """Append to an unpartitioned table, compacting it once it exceeds ``max_writes`` folders."""
    pending.append(name, rows)
    if sum(map(len, pending.stored[name].folders.values())) > max_writes:
        pending.replace(name, pending[name].hint("rebalance"))
