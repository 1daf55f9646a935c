from __future__ import annotations

import csv
import shutil
import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cotista.storage.merge import (
    KeyedTable,
    append_and_compact,
    compact,
    insert_new,
    upsert_rows,
    upsert,
)
from cotista.storage.store import ConcurrentCommitError, TableStore
from cotista.storage.warehouse import open_warehouse, query_warehouse
from tests.support import collect_sorted_rows

PARTITIONED_TABLE = KeyedTable("items", ["id"], "id DIV 10")


@pytest.fixture
def store(lake) -> TableStore:
    return lake.store("a store")


@pytest.fixture(params=["folder", "jdbc"])
def warehouse(spark, request, tmp_path):
    """Open a file-based or JDBC warehouse. The JDBC one uses Derby embedded in the Spark JVM."""
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return open_warehouse(spark, jdbc_url if request.param == "jdbc" else str(tmp_path))


def create_failing_df(spark):
    error = F.raise_error(F.lit("broken for the test"))
    return spark.range(1).select(error.cast("int").alias("id"))


def items(spark, *rows):
    return spark.createDataFrame(list(rows), "id int, version int, value string")


def test_copied_lake_reads_its_own_files(spark, lake, tmp_path):
    open_warehouse(spark, lake.default_warehouse).load(
        lake.gold.publish({"facts": spark.range(3)})
    )
    copy_dir = shutil.copytree(lake.path, tmp_path / "copy")
    facts = open_warehouse(spark, f"{copy_dir}/warehouse").tables()["facts"]
    assert facts.count() == 3
    assert all(f"{copy_dir}/gold/facts/" in name for name in facts.inputFiles())


def test_previous_versions_remain_readable(spark, store):
    for size in range(1, 6):
        assert store.publish({"numbers": spark.range(size)}).version == size
    assert store.read("numbers").count() == 5
    assert store.read("numbers", version=2).count() == 2
    with pytest.raises(KeyError):
        store.snapshot(6)


def test_empty_append_creates_table_with_schema(spark, store):
    with store.transaction() as txn:
        txn.append("items", items(spark), PARTITIONED_TABLE.partition)
    assert store.read("items").dtypes == items(spark).dtypes
    assert store.read("items").count() == 0


def test_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentCommitError), store.transaction() as stale_txn:
        stale_txn.replace("numbers", spark.range(1))
        store.publish({"numbers": spark.range(2)})
    assert store.read("numbers").count() == 2


def test_invalid_table_name_and_schema_mismatch_are_rejected(spark, store):
    with pytest.raises(ValueError, match="valid table name"):
        store.publish({"../outside": spark.range(1)})
    store.publish({"items": spark.range(1)})
    with pytest.raises(ValueError, match="columns"), store.transaction() as txn:
        txn.append("items", items(spark, (1, 1, "a")))


def test_unused_folders_exclude_retained_versions(spark, store):
    first, second, _ = (store.publish({"numbers": spark.range(n)}) for n in (1, 2, 3))
    folders = [
        snapshot.stored["numbers"].folders["all"][0] for snapshot in (first, second)
    ]
    assert store.unused_folders() == sorted(folders)
    assert store.unused_folders(keep_versions=2) == folders[:1]
    assert store.unused_folders(also_keep=[first]) == folders[1:]


def test_unused_folders_include_dropped_tables_but_not_unmanaged_folders(spark, store):
    assert store.unused_folders() == []
    snapshot = store.publish({"numbers": spark.range(1)})
    with store.transaction() as txn:
        txn.drop("numbers")
    Path(store.path.removeprefix("file:"), "numbers", "my notes").mkdir()
    assert store.unused_folders() == snapshot.stored["numbers"].folders["all"]


@settings(max_examples=10, deadline=None, database=None)
@given(
    texts=st.lists(st.text() | st.text('",\\\r\n #\0\ufeff'), min_size=30, max_size=60)
)
@example(texts=["", " a ", "\r", "a\r\nb", '"', '""', '\\"', "\\", '"\0'])
@example(texts=["#x", "null", "text", "y" * 70_000])
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    store = TableStore(spark, str(tmp_path_factory.mktemp("csv")))
    df = spark.createDataFrame(
        [(text, n) for n, text in enumerate(texts)], "text string, n int"
    )
    stored_df = store.publish({"texts": df}, "csv")["texts"]
    assert collect_sorted_rows(stored_df, "n", "text") == [
        (n, text or None) for n, text in enumerate(texts)
    ]


def test_csv_files_have_header_and_parse_with_standard_reader(spark, store):
    row = ('say "olá",\nthen go', date(2024, 2, 29), Decimal("-0.05"), 0.1 + 0.2)
    df = spark.createDataFrame(
        [row], "text string, day date, money decimal(20,2), rate double"
    )
    snapshot = store.publish({"export": df.coalesce(1)}, "csv")
    assert collect_sorted_rows(snapshot["export"]) == [row]
    (path,) = Path(store.path.removeprefix("file:")).glob("export/*/*.csv")
    with path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [df.columns, [str(value) for value in row]]


def test_upsert_rewrites_only_partitions_with_outdated_rows(spark, store):
    def upsert_batch(*rows):
        with store.transaction() as txn:
            upsert(txn, PARTITIONED_TABLE, items(spark, *rows), "version")
        return store.snapshot()

    before = (
        upsert_batch((1, 1, "a"), (2, 1, "b"), (11, 5, "c"), (21, 1, "d"))
        .stored["items"]
        .folders
    )
    batch = [(1, 2, "old"), (1, 3, None), (3, 1, "e"), (11, 4, "stale"), (22, 1, "f")]
    snapshot = upsert_batch(*batch)
    after = snapshot.stored["items"].folders
    assert dict(collect_sorted_rows(snapshot["items"], "id", "value")) == {
        1: None,
        2: "b",
        3: "e",
        11: "c",
        21: "d",
        22: "f",
    }
    assert before["0"][0] not in after["0"]
    assert after["1"] == before["1"]
    assert before["2"][0] in after["2"]
    assert upsert_batch(*batch).version == snapshot.version


@pytest.fixture(params=["few keys", "many keys"])
def merge_items(spark, store, request, monkeypatch):
    """Upsert a batch and return the table's folders, with keys either broadcast or shuffled."""
    if request.param == "many keys":
        monkeypatch.setattr("cotista.storage.merge._BROADCAST_KEYS", 0)

    def upsert_batch(*rows, table=PARTITIONED_TABLE):
        with store.transaction() as txn:
            upsert(txn, table, items(spark, *rows), "version")
        return store.snapshot().stored["items"].folders

    return upsert_batch


def test_upsert_rewrites_only_folders_containing_updated_keys(
    spark, store, merge_items
):
    merge_items((1, 1, "a"), (2, 1, "b"))
    before = merge_items((3, 1, "c"), (4, 1, "d"))
    for batch, expected_ids in (
        ([(4, 2, "D"), (5, 1, "e"), (5, 1, "e"), (1, 0, "stale")], [3, 4, 5]),
        ([(5, 3, "E"), (5, 2, "passed"), (6, 1, "f")], [4, 5, 6]),
    ):
        after = merge_items(*batch)
        written_df = spark.read.parquet(*set(after["0"]) - set(before["0"]))
        assert collect_sorted_rows(written_df, "id") == [
            (item_id,) for item_id in expected_ids
        ]
        before = after
    assert collect_sorted_rows(store.read("items"), "id", "value") == list(
        enumerate("abcDEf", 1)
    )


def test_upsert_keeps_null_keys_and_orders_null_versions_first(store, merge_items):
    table = KeyedTable("items", ["id"], "coalesce(id DIV 10, 0)")
    merge_items((1, None, "a"), (11, 1, "b"), table=table)
    batch = [(1, 0, "A"), (11, None, "stale"), (None, 1, "old"), (None, 2, "new")]
    assert len(merge_items(*batch, table=table)["0"]) == 1
    assert collect_sorted_rows(store.read("items")) == [
        (None, 2, "new"),
        (1, 0, "A"),
        (11, 1, "b"),
    ]


def test_insert_new_keeps_first_row_per_key(spark, store):
    for batch in ([(1, 2, "second"), (1, 1, "first")], [(1, 0, "late"), (2, 9, "new")]):
        with store.transaction() as txn:
            inserted_df = insert_new(
                txn, PARTITIONED_TABLE, items(spark, *batch), ["version"]
            )
    assert collect_sorted_rows(inserted_df, "value") == [("new",)]
    assert collect_sorted_rows(store.read("items"), "value") == [("first",), ("new",)]


def test_upsert_rows_preserves_unmatched_keys(spark, store):
    for batch in (
        [(1, 1, "a"), (11, 1, "b"), (12, 1, "c")],
        [(11, 0, "d"), (21, 1, "e")],
    ):
        with store.transaction() as txn:
            upsert_rows(txn, PARTITIONED_TABLE, items(spark, *batch))
    assert dict(collect_sorted_rows(store.read("items"), "id", "value")) == {
        1: "a",
        11: "d",
        12: "c",
        21: "e",
    }


def test_compaction_rewrites_only_fragmented_partitions(spark, store):
    with store.transaction() as txn:
        for item_id in (1, 2, 3, 11, 12):
            txn.append(
                "items", items(spark, (item_id, 1, "a")), PARTITIONED_TABLE.partition
            )
        compact(txn, PARTITIONED_TABLE, max_writes=2)
    folders = store.snapshot().stored["items"].folders
    assert (len(folders["0"]), len(folders["1"])) == (1, 2)
    assert collect_sorted_rows(store.read("items"), "id") == [
        (1,),
        (2,),
        (3,),
        (11,),
        (12,),
    ]


def test_large_table_is_read_in_multiple_partitions(spark, warehouse):
    ids = F.when(F.col("id") > 0, F.col("id")).alias("customer_id")
    warehouse.load(
        {"people": spark.range(100).select(ids), "nobody": spark.range(0).select(ids)}
    )
    people = warehouse.tables()["people"]
    assert people.count() == 100
    assert people.select(F.spark_partition_id()).distinct().count() > 1
    assert warehouse.tables()["nobody"].count() == 0


def test_load_overwrites_only_given_tables(spark, warehouse):
    assert not warehouse.tables()
    warehouse.load({"facts": spark.range(1), "cities": spark.range(2)})
    warehouse.load({"facts": spark.range(3)})
    row_counts_sql = (
        "SELECT (SELECT count(*) FROM facts), (SELECT count(*) FROM cities)"
    )
    assert collect_sorted_rows(query_warehouse(spark, warehouse, row_counts_sql)) == [
        (3, 2)
    ]


def test_failed_load_commits_nothing_and_can_be_retried(spark, warehouse):
    warehouse.load({"facts": spark.range(1)})
    with pytest.raises(Exception, match="broken for the test"):
        warehouse.load({"facts": spark.range(5), "cities": create_failing_df(spark)})
    assert {name: table.count() for name, table in warehouse.tables().items()} == {
        "facts": 1
    }
    warehouse.load({"facts": spark.range(5), "cities": spark.range(2)})
    assert warehouse.tables()["facts"].count() == 5


def test_append_and_compact_bounds_folder_count(spark, store):
    for batch_id in range(10):
        with store.transaction() as txn:
            append_and_compact(
                txn, "log", spark.range(batch_id, batch_id + 1), max_writes=3
            )
        assert len(txn.stored["log"].folders["all"]) <= 3
    assert collect_sorted_rows(store.read("log")) == [
        (batch_id,) for batch_id in range(10)
    ]
