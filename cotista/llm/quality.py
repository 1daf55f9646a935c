"""An interpretable rule-based quality classifier over text statistics, scored in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.llm.fitting import bounded_sample, sample_labelled_texts
from cotista.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from cotista.runtime import materialize

_SHORT_WORD_LENGTH = 3


@dataclass(frozen=True)
class QualityModel:
    """A fitted text quality classifier. Print ``rules`` to inspect the learned rules."""

    rules: RuleEnsemble

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        return _evaluate_once(text_statistics(text), self.rules.probability)

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``min_score``, keeping all columns."""
        return docs.filter(self.score("text") >= min_score)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit on at most ``max_examples`` labelled documents; a positive label means high quality.

    ``docs`` requires ``doc_id`` and ``text``, and ``labels`` requires ``doc_id`` and the column
    named by ``label_col``; other columns are ignored. Rows with a null id or label are dropped, an
    id with several labels uses the maximum, and duplicate documents count as separate examples.
    With no training data, every text scores 0.5.
    """
    labelled_df = sample_labelled_texts(docs, labels, label_col, max_examples)
    features_df = materialize(
        labelled_df.select("doc_id", "label", text_statistics("text").alias("values"))
    )
    examples = bounded_sample(features_df, max_examples).toArrow().flatten()
    feature_names = features_df.schema["values"].dataType.names
    features = {name: examples[f"values.{name}"].to_numpy() for name in feature_names}
    return QualityModel(fit_rule_ensemble(features, examples["label"].to_numpy() > 0))


def text_statistics(text: Column | str) -> Column:
    """Return a struct of text features.

    The features need no word list, so they apply to any script that separates words with spaces.
    """
    text = F.coalesce(text, F.lit(""))

    def compute_features(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        special_chars = parsed["unusual"]
        word_count = F.size(words)
        char_count = parsed["characters"]
        short_words = F.filter(words, lambda word: F.length(word) <= _SHORT_WORD_LENGTH)
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        features = {
            "words": word_count.cast("double"),
            "characters_per_word": _safe_ratio(char_count, word_count),
            "words_per_line": _safe_ratio(word_count, F.size(lines)),
            "distinct_word_share": _safe_ratio(
                F.size(F.array_distinct(words)), word_count
            ),
            "distinct_line_share": _safe_ratio(
                F.size(F.array_distinct(lines)), F.size(lines)
            ),
            "short_word_share": _safe_ratio(F.size(short_words), word_count),
            "echoed_word_share": _safe_ratio(F.size(consecutive_repeats), word_count),
            "stops_per_word": _safe_ratio(
                _count_chars(special_chars, r".!?"), word_count
            ),
            "capital_share": _safe_ratio(
                _count_chars(special_chars, r"\p{Lu}"), char_count
            ),
            "digit_share": _safe_ratio(
                _count_chars(special_chars, r"\p{N}"), char_count
            ),
            "symbol_share": _safe_ratio(
                F.length(special_chars) - _count_chars(special_chars, r"\p{L}\p{N}.,"),
                char_count,
            ),
        }
        return F.struct(*(value.alias(name) for name, value in features.items()))

    # Normalise whitespace first: splitting on a single character bypasses the regex engine.
    normalised_text = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    parsed = F.struct(
        F.length(text).alias("characters"),
        F.array_remove(F.split(normalised_text, " "), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        F.regexp_replace(normalised_text, r"[ a-z\p{Ll}\p{Lo}\p{M}]++", "").alias(
            "unusual"
        ),
    )
    return _evaluate_once(parsed, compute_features)


def _count_chars(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]++", ""))


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row, even inside a filter."""
    return F.transform(F.array(value), lambda x: func(x))[0]
