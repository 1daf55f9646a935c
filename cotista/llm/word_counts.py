"""Compute exact word counts for a corpus and score texts with a smoothed unigram model."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.llm.arrays import to_list_array
from cotista.llm.words import (
    clean_text,
    limit_arrow_batch_size,
    map_texts,
    lookup_indices,
    split_batches,
    split_words,
)
from cotista.runtime import materialize

END_TOKEN = ""
"""The end-of-text token. Words are never empty, so it can't collide with one."""

_SMOOTHING = 0.5
_MAX_COMMON_WORD_BYTES = 32
# A task buffers per-slice counts and merges them once they reach this many rows.
_MAX_PENDING_ROWS = 800_000


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``word`` and ``count`` table, including end tokens, with corpus totals."""

    table: DataFrame
    texts: int
    tokens: int
    distinct: int
    least_common: int
    """Minimum count for a short word to be in the common vocabulary that is sent to each task."""

    def score(self, docs_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Score each document with the unigram model.

        Returns ``passthrough_cols``, ``n_tokens``, ``n_known`` and the log10 probability
        ``base_score``. Uses add-0.5 smoothing, with one bucket for all out-of-vocabulary words.

        Common words are looked up map-side, and only the rest are joined. Only a frequent word of
        over 32 bytes can be a hot join key, and both sides of that join are materialized, so
        adaptive query execution can split skewed partitions.
        """
        is_short = F.octet_length("word") <= _MAX_COMMON_WORD_BYTES
        is_common = is_short & (F.col("count") >= self.least_common)
        common_table = self.table.filter(is_common).toArrow()
        common_words = common_table["word"].combine_chunks()
        log_counts = np.log10(common_table["count"].to_numpy() + _SMOOTHING)

        def lookup_common_words(texts: pa.Array) -> pa.Array:
            words = split_words(pc.ascii_lower(texts))
            indices = lookup_indices(words.distinct, common_words)
            is_rare = (indices < 0)[words.codes]
            rare_counts = np.bincount(words.owners[is_rare], minlength=len(texts))
            rare_words = to_list_array(
                words.distinct.take(words.codes[is_rare]), rare_counts
            )
            log_count_sums = words.total(np.append(log_counts, 0)[indices])
            fields = [
                words.counts,
                words.counts - rare_counts,
                log_count_sums,
                rare_words,
            ]
            return pa.StructArray.from_arrays(
                fields, ["words", "known", "total", "rare"]
            )

        schema = "struct<words: long, known: long, total: double, rare: array<string>>"
        lookup_col = map_texts("text", lambda: lookup_common_words, schema).alias(
            "found"
        )
        doc_stats_df = docs_df.select(
            F.struct(*passthrough_cols).alias("kept"), lookup_col
        )
        doc_stats_df = materialize(
            doc_stats_df.select(
                "kept", F.monotonically_increasing_id().alias("row"), "found.*"
            )
        )
        rare_stats_df = (
            doc_stats_df.select("row", F.explode("rare").alias("word"))
            .join(self.table.filter(~is_common), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + _SMOOTHING)).alias("rare_total"),
            )
        )
        n_tokens = F.col("words") + 1
        n_known_words = F.col("known") + F.zeroifnull("rare_known")
        log_counts_total = (
            F.col("total")
            + F.zeroifnull("rare_total")
            + (F.col("words") - n_known_words) * math.log10(_SMOOTHING)
            + math.log10(self.texts + _SMOOTHING)
        )
        log_normalizer = math.log10(self.tokens + _SMOOTHING * (self.distinct + 1))
        return doc_stats_df.join(rare_stats_df, "row", "left").select(
            "kept.*",
            n_tokens.alias("n_tokens"),
            (n_known_words + int(self.texts > 0)).alias("n_known"),
            (log_counts_total - n_tokens * log_normalizer).alias("base_score"),
        )


def count_words(docs_df: DataFrame, max_common: int = 500_000) -> WordCounts:
    """Count the ASCII-lowercased words in ``text``, plus one end token per row.

    Null text is treated as empty. At most ``max_common`` words of up to 32 bytes are ever collected
    to the driver.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    texts_df = docs_df.select(clean_text("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_partition, "word string, count long")
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    end_token_count = F.sum(
        F.when(F.col("word") == END_TOKEN, F.col("count")).otherwise(0)
    )
    histogram = (
        counts_df.groupBy(F.length(F.bin("count")).alias("bits"))
        .agg(
            F.count("*").alias("words"),
            F.sum("count").alias("tokens"),
            end_token_count.alias("ends"),
        )
        .collect()
    )
    min_bits = 1
    while (
        sum(bucket.words for bucket in histogram if bucket.bits >= min_bits)
        > max_common
    ):
        min_bits += 1
    totals = (
        sum(bucket[name] for bucket in histogram)
        for name in ("ends", "tokens", "words")
    )
    return WordCounts(counts_df, *totals, least_common=1 << (min_bits - 1))


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.Table] = []
    for batch in split_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        vocabulary = pa.concat_arrays(
            [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
        )
        counts = np.append(np.bincount(words.codes), len(batch))
        pending.append(pa.table({"word": vocabulary, "count": counts}))
        if sum(map(len, pending)) >= _MAX_PENDING_ROWS:
            yield from _merge_counts(pending)
            pending = []
    if pending:
        yield from _merge_counts(pending)


def _merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(tables)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"word": sums["word"], "count": sums["count_sum"]}).to_batches()
