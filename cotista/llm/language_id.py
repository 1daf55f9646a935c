"""Word-level language identification for code-switched text, using a linear-chain CRF.

Word features are affixes, byte n-grams and lexicon membership. Labels exist only at the document
level, so training sequences are synthesized by concatenating phrases from documents in different
languages. This lets the transition scores learn that language switches are rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotista.llm import words as text_words
from cotista.llm.arrays import to_list_array, lengths_to_offsets, parent_indices
from cotista.llm.chain_crf import ChainPosteriors
from cotista.llm.fitting import minimise, deterministic_uniform
from cotista.llm.words import (
    ArrayFunction,
    WordCache,
    TokenizedTexts,
    normalize_words,
    split_words,
)
from cotista.runtime import materialize

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "struct<lang: string, score: double, "
    "spans: array<struct<lang: string, first_word: long, words: long>>>"
)
_HASH_BITS = 17
# The 64-bit golden-ratio multiplier used in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 5
_MIN_LEXICON_EXAMPLES = 3
_FEATURE_BATCH_BYTES = 128 << 10
# Forward-backward stores several values per word and language, so batches shrink as languages grow.
_CRF_BATCH_BYTES = 12 << 20
_MAX_LANGUAGES = 256
_WORDS_PER_PHRASE = 24
_WORDS_PER_SEQUENCE = 64
_L2_PENALTY = 2.0
_TRAINING_STEPS = 40


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with one lexicon, feature weight column and transition score row per language."""

    languages: tuple[str, ...]
    lexicons: tuple[pa.Array, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``score`` and ``spans`` for the whole text.

        ``lang`` is the language with the largest expected fraction of the text's letters, with ties
        broken by code point order, and ``score`` is that fraction. ``spans`` are runs of words with
        the same most likely language; words without letters are labelled from their neighbours. A
        text that is null or has no letters returns ``und``, with score 0 and no spans.
        """
        batch_bytes = _CRF_BATCH_BYTES // (len(self.languages) + 2)
        return text_words.map_texts(text, self.identifier, _RESULT_SCHEMA, batch_bytes)

    def identifier(self) -> ArrayFunction:
        """Return a function that applies :meth:`identify` to an in-memory Arrow array of texts."""
        score_cache = WordCache(self._word_scores)
        num_languages = len(self.languages)
        language_names = pa.array([*self.languages, UNDETERMINED])

        def identify_texts(texts: pa.Array) -> pa.Array:
            words = _normalize_words(split_words(texts))
            scores = (
                score_cache(words.distinct)
                .flatten()
                .to_numpy()
                .reshape(-1, num_languages)
            )
            chains = ChainPosteriors(
                scores.astype(float), words.codes, words.counts, self.transitions
            )
            posteriors = chains.posteriors()
            word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
            expected_letters = np.array(
                [
                    np.bincount(words.owners, word_lengths * p, len(texts))
                    for p in posteriors.T
                ]
            )
            totals = expected_letters.sum(axis=0)
            is_known = (totals > 0) & (self.languages != (UNDETERMINED,))
            fields = {
                "lang": language_names.take(
                    np.where(is_known, expected_letters.argmax(axis=0), num_languages)
                ),
                "score": np.divide(
                    expected_letters.max(axis=0),
                    totals,
                    np.zeros(len(texts)),
                    where=is_known,
                ),
                "spans": _build_language_spans(
                    words, posteriors.argmax(axis=1), is_known, language_names
                ),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return identify_texts

    def _word_scores(self, words: pa.Array) -> pa.Array:
        batches = (
            words[batch_slice]
            for batch_slice in text_words.iter_text_slices(words, _FEATURE_BATCH_BYTES)
        )
        scores = [
            _scatter_add_rows(
                *_extract_features(batch, self.lexicons), self.weights, len(batch)
            )
            for batch in batches
        ]
        flat_scores = np.concatenate(scores).astype(np.float32).ravel()
        return pa.FixedSizeListArray.from_arrays(flat_scores, len(self.languages))


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 400, words_per_example: int = 64
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns; other columns are ignored.

    Samples at most ``examples_per_language`` distinct texts per language, and takes one passage of
    up to ``words_per_example`` words from a pseudo-random position in each. Rows with a null
    language or no letters are skipped, and duplicate rows count once. Without training data, the
    model predicts ``und`` for every text. Raises ``ValueError`` for more than 256 languages.
    """
    examples = _sample_passages(docs, examples_per_language, words_per_example)
    if not len(examples):
        return LanguageModel(
            (UNDETERMINED,), (), np.zeros((1 << _HASH_BITS, 1)), np.zeros((1, 1))
        )
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    words = _normalize_words(split_words(examples["text"].combine_chunks()))
    labels = labels[words.owners]
    lexicons = tuple(
        _build_lexicon(words, labels == label) for label in range(len(languages))
    )
    return LanguageModel(
        tuple(languages), lexicons, *_train_crf(words, labels, lexicons)
    )


def _sample_passages(
    docs: DataFrame, examples_per_language: int, words_per_example: int
) -> pa.Table:
    labelled = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.rlike("text", F.lit(r"\p{L}"))
    )
    text_counts = materialize(
        labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    )
    if text_counts.count() > _MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {_MAX_LANGUAGES} languages")
    with_draw = labelled.join(F.broadcast(text_counts), "lang").withColumn(
        "draw", deterministic_uniform("text")
    )
    words = F.regexp_extract_all(
        text_words.clean_text("text"), F.lit(text_words.WORD_PATTERN), 0
    )
    candidates = with_draw.filter(
        F.col("draw") * F.col("texts") < 2 * examples_per_language
    )
    candidates = candidates.withColumn("words", words)
    start = (
        F.pmod(
            F.hash("draw"),
            F.greatest(F.size("words") - words_per_example + 1, F.lit(1)),
        )
        + 1
    )
    passage = F.array_join(F.slice("words", start, words_per_example), " ").alias(
        "text"
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = (
        candidates.select("lang", "draw", passage)
        .distinct()
        .withColumn("place", row_number)
    )
    sample = ranked.filter(F.col("place") <= examples_per_language).toArrow()
    return sample.sort_by([("lang", "ascending"), ("place", "ascending")])


def _normalize_words(words: TokenizedTexts) -> TokenizedTexts:
    encoded = normalize_words(words.distinct).dictionary_encode()
    return words._replace(
        distinct=encoded.dictionary, codes=encoded.indices.to_numpy()[words.codes]
    )


def _build_lexicon(words: TokenizedTexts, language_mask: np.ndarray) -> pa.Array:
    """Return the words that occur in at least ``_MIN_LEXICON_EXAMPLES`` examples of a language."""
    vocab_size = len(words.distinct)
    word_ids = (
        np.unique((words.owners * vocab_size + words.codes)[language_mask]) % vocab_size
    )
    return words.distinct.filter(
        np.bincount(word_ids, minlength=vocab_size) >= _MIN_LEXICON_EXAMPLES
    )


def _extract_features(
    words: pa.Array, lexicons: tuple[pa.Array, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and feature ids. Empty words have no features."""
    pairs = list(_hashed_char_ngrams(words))
    for lexicon_index, lexicon in enumerate(lexicons):
        matches = np.flatnonzero(
            pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
        )
        pairs.append(
            (matches, np.full(len(matches), (1 << _HASH_BITS) + lexicon_index))
        )
    word_indices, features = map(np.concatenate, zip(*pairs))
    has_letters = (pc.binary_length(words).to_numpy() > 0)[word_indices]
    return word_indices[has_letters], features[has_letters]


def _hashed_char_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hashes for all short byte n-grams and longer prefixes and suffixes."""
    data, lengths = text_words.encode_with_boundaries(words, "^", "$")
    word_indices = parent_indices(lengths)
    remaining = lengths_to_offsets(lengths)[1:][word_indices] - np.arange(len(data))
    at_start = remaining == lengths[word_indices]
    hashes = np.zeros(len(data), np.uint64)
    for size in range(1, _MAX_AFFIX_LENGTH + 2):
        hashes = (hashes + np.roll(data, 1 - size)) * _HASH_MULTIPLIER
        is_affix = (at_start & (remaining > size)) | (remaining == size)
        starts = np.flatnonzero(
            remaining >= size if size <= _MAX_NGRAM_LENGTH else is_affix
        )
        yield word_indices[starts], (hashes[starts] >> np.uint64(64 - _HASH_BITS)).view(
            np.int64
        )


def _scatter_add_rows(
    target_rows: np.ndarray, source_rows: np.ndarray, table: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``table[source_rows]`` into the ``target_rows`` of a new matrix of ``num_rows`` rows."""
    return np.array(
        [np.bincount(target_rows, column[source_rows], num_rows) for column in table.T],
        float,
    ).T


def _train_crf(
    words: TokenizedTexts, labels: np.ndarray, lexicons: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the conditional likelihood of shuffled phrases, with L2 regularization."""
    rng = np.random.default_rng(0)
    num_languages = len(lexicons)
    num_words = len(labels)
    is_phrase_start = (np.diff(words.owners, prepend=-1) > 0) | (
        rng.random(num_words) < 1 / _WORDS_PER_PHRASE
    )
    order = np.argsort(
        rng.random(num_words + 1)[np.cumsum(is_phrase_start)], kind="stable"
    )
    codes, labels = words.codes[order], labels[order]
    lengths = np.bincount(np.arange(num_words) // _WORDS_PER_SEQUENCE)
    transition_ends = np.flatnonzero(np.arange(num_words) % _WORDS_PER_SEQUENCE)
    transition_counts = np.zeros((num_languages, num_languages))
    np.add.at(
        transition_counts, (labels[transition_ends - 1], labels[transition_ends]), 1
    )
    word_indices, hashed_features = _extract_features(words.distinct, lexicons)
    seen_features, features = np.unique(hashed_features, return_inverse=True)
    # Diagonal preconditioning: frequent features take smaller steps, which evens out the curvature.
    feature_counts = np.bincount(
        features, np.bincount(codes)[word_indices], len(seen_features)
    )
    scale = 1 / np.sqrt(
        _L2_PENALTY
        + np.r_[np.full(num_languages, num_words / num_languages), feature_counts][
            :, None
        ]
        / 100
    )

    def loss_and_gradient(scaled_parameters: np.ndarray) -> tuple[float, np.ndarray]:
        parameters = scaled_parameters.reshape(-1, num_languages) * scale
        transitions = parameters[:num_languages]
        scores = _scatter_add_rows(
            word_indices, features, parameters[num_languages:], len(words.distinct)
        )
        chains = ChainPosteriors(scores, codes, lengths, transitions)
        residuals = chains.posteriors()
        residuals[np.arange(num_words), labels] -= 1
        word_gradient = _scatter_add_rows(
            codes, np.arange(num_words), residuals, len(words.distinct)
        )
        feature_gradient = _scatter_add_rows(
            features, word_indices, word_gradient, len(seen_features)
        )
        gradient = (
            np.r_[chains.expected_transitions() - transition_counts, feature_gradient]
            + _L2_PENALTY * parameters
        )
        log_likelihood = (
            scores[codes, labels].sum()
            + (transition_counts * transitions).sum()
            - chains.log_partition()
        )
        return (
            _L2_PENALTY / 2 * (parameters**2).sum() - log_likelihood,
            (gradient * scale).ravel(),
        )

    initial_parameters = np.zeros(len(scale) * num_languages)
    fitted = (
        minimise(loss_and_gradient, initial_parameters, steps=_TRAINING_STEPS).reshape(
            -1, num_languages
        )
        * scale
    )
    weights = np.zeros(
        ((1 << _HASH_BITS) + num_languages, num_languages), np.float32, order="F"
    )
    weights[seen_features] = fitted[num_languages:]
    return weights, fitted[:num_languages]


def _build_language_spans(
    words: TokenizedTexts,
    labels: np.ndarray,
    is_known: np.ndarray,
    language_names: pa.Array,
) -> pa.Array:
    starts = np.flatnonzero(
        np.diff(labels, prepend=-1) | np.diff(words.owners, prepend=-1)
    )
    text_indices = words.owners[starts]
    fields = {
        "lang": language_names.take(labels[starts]),
        "first_word": starts - lengths_to_offsets(words.counts)[text_indices],
        "words": np.diff(starts, append=len(labels)),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields)).filter(
        is_known[text_indices]
    )
    return to_list_array(
        spans, np.bincount(text_indices, minlength=len(is_known)) * is_known
    )
