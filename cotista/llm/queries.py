"""Queries that run the corpus operators with production settings, each over a full raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotista.llm import web_archive
from cotista.llm.fitting import in_fold
from cotista.llm.jaccard_join import jaccard_join
from cotista.llm.language_id import fit_language_model
from cotista.llm.mixing import MixPlan, mix_sources
from cotista.llm.multi_index import build_multi_index
from cotista.llm.packing import PackingConfig, pack_documents
from cotista.llm.quality import fit_quality_model
from cotista.llm.subword_model import read_subword_model
from cotista.llm.token_ids import vocabulary_path
from cotista.llm.toxicity import SeverityModel, fit_severity_model
from cotista.llm.va_file import exact_top_k
from cotista.llm.vectors import is_finite
from cotista.llm.word_counts import count_words
from cotista.runtime import new_scratch_path
from cotista.sources.raw import raw_path

MIN_QUALITY_SCORE = 0.7

_NUM_NEIGHBOURS = 5
_QUERY_VECTOR_FILTER = "vec_id % 50 = 0"


def read_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read a raw table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(raw_path(raw_dir, name))


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences with EOS id 1, returning one row per piece."""
    tokenizer_path = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    return pack_documents(
        docs, tokenizer_path, end_id=1, packing=PackingConfig(capacity=2048)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_key",
        "ids",
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a training mix with a budget of 1.5 times the corpus size.

    Source weights cycle through 5, 2, 1, and each document is used at most twice.
    """
    return mix_sources(docs, weights=(5, 2, 1), budget_share=1.5, max_repeats=2)


def train_severity_model(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Train a severity model with four grades: clean, plus three tiers of toxic documents."""
    return fit_severity_model(docs, labels, "toxic", tiers=3)


def near_duplicate_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of 4-word shingles (threshold 0.85)."""
    return jaccard_join(read_table(spark, raw_dir, "documents"), n=4, threshold=0.85)


def quality_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of four folds from training."""
    docs = read_table(spark, raw_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        docs, read_table(spark, raw_dir, "labels").filter(~held_out)
    )
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def toxicity_grades(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predict whether each document is toxic, along with its severity grade."""
    docs = read_table(spark, raw_dir, "documents")
    model = train_severity_model(docs, read_table(spark, raw_dir, "labels"))
    return docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )


def language_model_scores(
    spark: SparkSession, raw_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a subword model and a word unigram baseline.

    One of five folds is held out from training.
    """
    docs = read_table(spark, raw_dir, "documents")
    held_out = in_fold(1, 5)
    word_counts = count_words(docs.filter(~held_out))
    model_path = vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    model = read_subword_model(model_path).adapted(word_counts)
    passthrough_cols = (
        "doc_id",
        held_out.alias("held_out"),
        model.score("text").alias("score"),
    )
    train_tokens = F.lit(word_counts.tokens).cast("long").alias("train_tokens")
    return word_counts.score(docs, *passthrough_cols).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predict each document's language and span count, holding out one of four folds."""
    docs = read_table(spark, raw_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = (
        fit_language_model(docs.filter(~held_out)).identify("text").alias("found")
    )
    return docs.select("doc_id", held_out.alias("held_out"), prediction).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.spans) AS n_spans",
    )


def packed_pieces(
    spark: SparkSession, raw_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    return pack_training_documents(
        read_table(spark, raw_dir, "documents"), tokenizer_dir
    ).drop("ids")


def source_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    decisions_df = plan_training_mix(
        read_table(spark, raw_dir, "documents")
    ).decisions()
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return decisions_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def highest_inner_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th vector.

    Embeddings are quantised to fixed point with 8 fractional bits. Self-matches are excluded.
    """
    finite_df = read_table(spark, raw_dir, "embeddings").filter(is_finite("embedding"))
    fixed_point = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    quantised_df = finite_df.select("vec_id", fixed_point.alias("embedding"))
    return exact_top_k(
        quantised_df, quantised_df.filter(_QUERY_VECTOR_FILTER), _NUM_NEIGHBOURS
    )


def nearest_by_cosine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find the approximate top 5 cosine neighbours of every 50th vector with the multi-index."""
    embeddings = read_table(spark, raw_dir, "embeddings")
    return build_multi_index(embeddings, recall_at=_NUM_NEIGHBOURS).search(
        embeddings.filter(_QUERY_VECTOR_FILTER), _NUM_NEIGHBOURS
    )


def archived_pages(
    spark: SparkSession, raw_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages to ``folder`` (default: a scratch path) and read the records back."""
    folder = folder or new_scratch_path(spark, "web-archive")
    packages = web_archive.write_packages(read_table(spark, raw_dir, "pages"), folder)
    records = web_archive.read_records(
        web_archive.locate_records(packages, folder), folder
    )
    return records.selectExpr(
        "page_id",
        "IF(record_type = 'revisit', declared_bytes, length(payload)) AS payload_bytes",
        "IF(record_type = 'revisit', declared_digest, sha1(payload)) AS payload_digest",
        "record_type",
        "refers_to",
    )
