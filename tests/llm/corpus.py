"""Helpers for building small test corpora. All text is synthetic, including the abusive words."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotista.cross_check import build_duckdb_sql
from cotista.sources.raw import raw_path
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": ["ta", "ko", "mi", "ra", "nu", "se", "ka", "to"],
    "bb": ["sch", "ung", "ei", "ber", "ö", "cht", "keit", "en"],
    "cc": ["да", "но", "ли", "ст", "ве", "ро", "ки", "ть"],
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "size draw row key score label count found ids digest target words held_out a.b".split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create documents from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).coalesce(num_partitions)
    )


def create_labels_df(
    spark: SparkSession, label_col: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), label_col: pa.int32()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(1))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def read_raw_rows(raw_dir: str, table: str) -> list[dict]:
    return pq.read_table(raw_path(raw_dir, table)).to_pylist()


def assert_matches_reference_sql(df: DataFrame, query_name: str, raw_dir: str) -> None:
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.read_parquet(raw_path(raw_dir, table)).create_view(table)
        expected = conn.sql(build_duckdb_sql(query_name))
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())
