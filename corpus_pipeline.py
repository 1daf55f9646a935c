"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, which is materialized as Parquet first.
All stages except the last preserve the schema of ``documents``, including extra columns of any
name. No stage truncates long texts, and every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cotista.llm import queries
from cotista.llm.jaccard_join import drop_near_duplicates
from cotista.llm.quality import fit_quality_model
from cotista.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Ties are kept.

    Classification depends only on the text, so duplicate rows get the same result and other columns
    may be null. A null or empty text has no abusive features.
    """
    model = queries.train_severity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return model.keep_clean(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. The minimum score is inclusive.

    Scoring depends only on the text, so duplicate rows get the same result and other columns may be
    null. A null text is scored as an empty string.
    """
    model = fit_quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return model.keep_good(docs, queries.MIN_QUALITY_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    The 0.8 similarity threshold is inclusive, null ids sort last, and identical rows are kept once.
    Null and empty texts never count as duplicates, so all of them are kept.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target.

    A null source is treated as its own source, and a null or empty text has size 0. Rows with the
    same id and text, including nulls, are sampled the same number of times.
    """
    return queries.plan_training_mix(docs).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents and pack their chunks, with their ids, into training sequences.

    A null or empty text yields only the end-of-document token. Duplicate rows and rows with null
    ids are packed separately and distinguished by ``doc_key``.
    """
    return queries.pack_training_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
