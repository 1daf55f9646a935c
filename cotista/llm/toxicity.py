"""Toxicity severity scoring by ordinal regression on word and word-prefix features.

Spark counts features over the labeled texts and selects those associated with toxicity; the model
is then fitted on the reduced feature matrix. Features are counts rather than relative frequencies,
so clean text around an insult doesn't dilute the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.llm.arrays import to_list_array, flatten, parent_indices
from cotista.llm.fitting import bounded_sample, sample_labelled_texts, sigmoid
from cotista.llm.ordinal import SparseRows, fit_cumulative_link
from cotista.llm.words import (
    TokenizedTexts,
    normalize_words,
    clean_text,
    limit_arrow_batch_size,
    map_texts,
    split_batches,
    split_words,
)
from cotista.runtime import materialize

# Word prefixes of these lengths let one weight generalize to unseen inflections and compounds.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Minimum ratio of a feature's document frequency rate in toxic texts to that in clean texts.
_MIN_LIFT = 4
# Minimum likelihood-ratio (G-test) statistic for a feature to be selected (p = 0.0001).
_MIN_G_STATISTIC = 15.1


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model with shared weights and a threshold between adjacent grades."""

    features: pa.Array
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of predictions for the whole text; null or empty text has no features.

        ``probability`` is the probability of a grade above 0, and ``toxic`` is whether it exceeds
        0.5. ``grade`` is the median grade (the lower one on a tie) and ``severity`` is the expected
        grade.
        """
        schema = (
            "struct<toxic: boolean, probability: double, grade: int, severity: double>"
        )
        return map_texts(text, lambda: self.assess_texts, schema)

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Filter out rows whose ``text`` is toxic, preserving all columns."""
        return docs.filter(~self.assess("text")["toxic"])

    def assess_texts(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`assess` for an in-memory array of texts."""
        scores = build_feature_matrix(texts, self.features).times(self.weights)
        prob_at_least = np.c_[
            np.ones(len(texts)), sigmoid(scores[:, None] - self.thresholds)
        ]
        probability = prob_at_least[:, self.grades > 0].max(axis=1, initial=0)
        fields = {
            "toxic": probability > 0.5,
            "probability": probability,
            "grade": self.grades[(prob_at_least > 0.5).sum(axis=1) - 1].astype(
                np.int32
            ),
            "severity": prob_at_least @ np.diff(self.grades, prepend=0),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    tiers: int | None = None,
    max_examples: int = 20_000,
    max_features: int = 2_000,
    lasso: float = 0.3,
) -> SeverityModel:
    """Fit a model on at most ``max_examples`` documents graded from 0 (clean) upwards.

    For binary labels, set ``tiers`` to first bucket the flagged documents into equal-frequency
    grades from 1 to ``tiers``, based on how much abusive vocabulary they use.

    ``docs`` requires ``doc_id`` and ``text``, and ``labels`` requires ``doc_id`` and the ``label``
    column; other columns are ignored. Rows with a null id or label are skipped, an id with several
    labels takes the highest, and duplicate documents are each counted. If only one grade occurs,
    the model always predicts it. With no training data, it predicts every text as clean.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labeled_df = sample_labelled_texts(docs, labels, label, max_examples)
    examples_df = materialize(labeled_df.withColumn("text", clean_text("text")))
    features = _select_features(examples_df, max_features)

    def featurize(texts: pa.Array) -> pa.Array:
        matrix = build_feature_matrix(texts, features)
        row_order = np.argsort(matrix.rows, kind="stable")
        lengths = np.bincount(matrix.rows, minlength=len(texts))
        lists = [
            to_list_array(arr[row_order], lengths)
            for arr in (matrix.columns, matrix.values)
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    row = map_texts(
        "text", lambda: featurize, "struct<columns: array<long>, values: array<double>>"
    )
    featurized_df = materialize(examples_df.select("doc_id", "label", row.alias("row")))
    table = bounded_sample(featurized_df, max_examples).toArrow().flatten()
    (columns, lengths), (values, _) = flatten(table["row.columns"]), flatten(
        table["row.values"]
    )
    matrix = SparseRows(
        parent_indices(lengths), columns, values, (len(table), len(features))
    )
    targets = table["label"].to_numpy()
    if tiers and (targets > 0).any():
        targets = _grade_flagged_texts(matrix, targets > 0, tiers, lasso)
    grades, levels = np.unique(targets if len(targets) else [0], return_inverse=True)
    weights, thresholds = fit_cumulative_link(matrix, levels, lasso)
    return SeverityModel(
        features.filter(weights != 0), weights[weights != 0], grades, thresholds
    )


def build_feature_matrix(texts: pa.Array, features: pa.Array) -> SparseRows:
    """Build a sparse matrix with one row per text and ``1 + ln(count)`` per feature present."""
    words = split_words(texts)
    columns = pc.index_in(_word_features(words), features).fill_null(-1).to_numpy()
    return _count_features(words, columns, len(features))


def _word_features(words: TokenizedTexts) -> pa.Array:
    """Return the distinct words with a trailing space, then their prefixes grouped by length."""
    normalized = normalize_words(words.distinct).cast(pa.string())
    length = pc.utf8_length(normalized)
    full_words = pc.if_else(
        pc.greater(length, 0), pc.binary_join_element_wise(normalized, "", " "), None
    )
    prefixes = [
        pc.if_else(
            pc.greater_equal(length, size),
            pc.utf8_slice_codeunits(normalized, 0, size),
            None,
        )
        for size in _STEM_LENGTHS
    ]
    return pa.concat_arrays([full_words, *prefixes])


def _count_features(
    words: TokenizedTexts, columns: np.ndarray, num_features: int
) -> SparseRows:
    """Return a sparse matrix of log-scaled feature counts per text.

    ``columns`` maps each entry of :func:`_word_features` to a column index, or -1 to exclude it.
    """
    columns = columns.reshape(1 + len(_STEM_LENGTHS), -1)
    hits = np.flatnonzero((columns >= 0).any(axis=0)[words.codes])
    codes = words.codes[hits]
    row_starts = words.owners[hits] * num_features
    parts = []
    for group_columns in columns:
        hit_columns = group_columns[codes]
        parts.append(
            np.unique((row_starts + hit_columns)[hit_columns >= 0], return_counts=True)
        )
    flat_indices, counts = map(np.concatenate, zip(*parts))
    return SparseRows(
        *np.divmod(flat_indices, num_features),
        1 + np.log(counts),
        (len(words.counts), num_features),
    )


def _select_features(examples_df: DataFrame, max_features: int) -> pa.Array:
    """Select the features most significantly overrepresented in toxic texts, ranked by G-test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            encoded = _word_features(words).dictionary_encode()
            names = encoded.dictionary
            matrix = _count_features(
                words, encoded.indices.fill_null(-1).to_numpy(), len(names)
            )
            is_toxic = (batch["label"].to_numpy() > 0)[matrix.rows]
            toxic_counts = np.bincount(matrix.columns[is_toxic], minlength=len(names))
            clean_counts = np.bincount(matrix.columns[~is_toxic], minlength=len(names))
            yield pa.record_batch(
                {"feature": names, "toxic": toxic_counts, "clean": clean_counts}
            )

    n_toxic, n_clean = examples_df.selectExpr(
        "count_if(label > 0)", "count_if(label <= 0)"
    ).first()
    if not n_toxic or not n_clean:
        return pa.array([], pa.string())
    partial_counts_df = examples_df.mapInArrow(
        count_doc_frequencies, "feature string, toxic long, clean long"
    )
    counts_df = partial_counts_df.groupBy("feature").agg(
        F.sum("toxic").alias("a"), F.sum("clean").alias("b")
    )
    a, b = F.col("a"), F.col("b")
    g_statistic = 2 * (
        _log_likelihood(a, b)
        + _log_likelihood(n_toxic - a, n_clean - b)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    significant_df = counts_df.filter(
        (a / n_toxic >= _MIN_LIFT * b / n_clean) & (g_statistic >= _MIN_G_STATISTIC)
    )
    selected_df = significant_df.orderBy(g_statistic.desc(), "feature").limit(
        max_features
    )
    return selected_df.toArrow()["feature"].combine_chunks().cast(pa.string())


def _log_likelihood(toxic_count: Column, clean_count: Column) -> Column:
    """Return the log-likelihood of the counts under their observed proportions."""
    total = F.greatest(toxic_count + clean_count, F.lit(1))
    return sum(
        n * F.log(F.greatest(n, F.lit(1)) / total) for n in (toxic_count, clean_count)
    )


def _grade_flagged_texts(
    matrix: SparseRows, flagged: np.ndarray, tiers: int, lasso: float
) -> np.ndarray:
    """Grade flagged texts by quantile of their score under a binary model's positive weights."""
    weights, _ = fit_cumulative_link(
        matrix, np.unique(flagged, return_inverse=True)[1], lasso
    )
    abuse_scores = matrix.times(np.maximum(weights, 0))
    bin_edges = np.quantile(abuse_scores[flagged], np.arange(1, tiers) / tiers)
    return flagged * (1 + np.searchsorted(bin_edges, abuse_scores))
