"""Subword unigram language model that marginalizes over all segmentations of a text.

The pieces come from an existing SentencePiece vocabulary and are fixed. Their weights are
initialized from its scores and can be adapted to a corpus by expectation maximization (EM). The
model follows Kudo, "Subword Regularization" (2018).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cotista.llm.lattice import Lattice, Trie
from cotista.llm.word_counts import END_TOKEN, WordCounts
from cotista.llm.words import (
    ArrayFunction,
    WordCache,
    map_texts,
    cache_per_worker,
    split_words,
    iter_text_slices,
)

_LATTICE_BATCH_BYTES = 64 << 10
# Matches pieces that can occur in ASCII-lowercased text with one space before each word.
_VALID_PIECE_PATTERN = re.compile(rb" ?[^A-Z\x20\x09-\x0D]*")
# Flattens the head of the Zipf distribution used when a vocabulary's scores are only ranks.
_RANK_OFFSET = 10
_PIECES_PER_TEXT = 1000


@dataclass(frozen=True)
class SubwordModel:
    """UTF-8 pieces and their natural log-probabilities, with a final entry for end of text."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the log10 probability of the ASCII-lowercased text, summed over segmentations.

        Pieces never cross word boundaries, so a text's lattice is the concatenation of its word
        lattices. Byte fallback gives every text a finite score. A null or empty text gets only the
        end-of-text score.
        """
        return map_texts(text, self.scorer, "double")

    def scorer(self) -> ArrayFunction:
        """Return a function that computes :meth:`score` for an in-memory array of texts."""
        trie = Trie(self.pieces)

        def compute_log_marginals(words: pa.Array) -> pa.Array:
            lattices = self._lattices(trie, words)
            return pa.array(
                np.concatenate([lattice.log_marginals() for _, lattice in lattices])
            )

        marginal_cache = WordCache(compute_log_marginals)

        def score_texts(texts: pa.Array) -> pa.Array:
            words = split_words(pc.ascii_lower(texts))
            totals = words.total(marginal_cache(words.distinct).to_numpy())
            return pa.array((totals + self.log_probabilities[-1]) / math.log(10))

        return score_texts

    def adapted(
        self, counts: WordCounts, passes: int = 2, prior: float = 1000.0
    ) -> SubwordModel:
        """Return a model with its weights re-estimated by EM on all words in ``counts``.

        The current model contributes ``prior`` pseudo-counts in total, so an empty corpus leaves
        it unchanged.
        """
        model = self
        for _ in range(passes):
            totals = model._expected_counts(counts) + prior * np.exp(
                self.log_probabilities
            )
            model = replace(model, log_probabilities=np.log(totals / totals.sum()))
        return model

    def _expected_counts(self, counts: WordCounts) -> np.ndarray:
        get_trie = cache_per_worker(lambda: Trie(self.pieces))

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(len(self.log_probabilities))
            for batch in batches:
                for word_slice, lattice in self._lattices(get_trie(), batch["word"]):
                    expected += lattice.expected_counts(
                        batch["count"].to_numpy()[word_slice]
                    )
            yield pa.record_batch(
                {"piece": np.flatnonzero(expected), "uses": expected[expected != 0]}
            )

        words_df = counts.table.filter(F.col("word") != END_TOKEN)
        partial_counts_df = words_df.mapInArrow(
            count_partition, "piece long, uses double"
        )
        piece_counts = (
            partial_counts_df.groupBy("piece")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        totals = np.zeros(len(self.log_probabilities))
        totals[piece_counts["piece"].to_numpy()] = piece_counts["uses"].to_numpy()
        totals[-1] = counts.texts
        return totals

    def _lattices(self, trie: Trie, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        for word_slice in iter_text_slices(words, _LATTICE_BATCH_BYTES):
            yield word_slice, Lattice(trie, self.log_probabilities, words[word_slice])


def read_subword_model(path: str) -> SubwordModel:
    """Load the pieces and scores from a SentencePiece model file.

    A unigram vocabulary's scores are log-probabilities. A byte-pair encoding (BPE) vocabulary has
    integer scores that only rank the pieces; these are converted to probabilities by Zipf's law.
    """
    sp = SentencePieceProcessor(model_file=path)
    special_checks = sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte
    ids = [
        i
        for i in range(sp.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array(sp.get_score(ids))
    if (scores == scores.round()).all():
        scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + _RANK_OFFSET)
    return build_subword_model(dict(zip(sp.id_to_piece(ids), scores)))


def build_subword_model(scores: dict[str, float]) -> SubwordModel:
    """Build a model from pieces and their log weights, where ``▁`` marks the start of a word.

    Missing single bytes are added as pieces with the lowest weight, and the weights are normalized.
    """
    vocab = {
        piece.replace("▁", " ").encode(): score
        for piece, score in scores.items()
        if piece
    }
    fallback = dict.fromkeys(
        (bytes([byte]) for byte in range(256)), min(vocab.values(), default=0)
    )
    valid_vocab = {
        key: value
        for key, value in (fallback | vocab).items()
        if _VALID_PIECE_PATTERN.fullmatch(key)
    }
    weights = np.array(list(valid_vocab.values()), float)
    weights = np.append(
        weights, np.logaddexp.reduce(weights) - math.log(_PIECES_PER_TEXT)
    )
    return SubwordModel(tuple(valid_vocab), weights - np.logaddexp.reduce(weights))
