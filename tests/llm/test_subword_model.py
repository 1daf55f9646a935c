from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from cotista.llm import queries
from cotista.llm.lattice import Lattice, Trie
from cotista.llm.subword_model import read_subword_model, build_subword_model
from cotista.llm.token_ids import vocabulary_path
from cotista.llm.word_counts import count_words
from cotista.llm.words import WordCache, map_texts, split_words, iter_text_slices
from tests.llm.corpus import (
    create_documents_df,
    reference_tokenize,
    generate_text,
    read_raw_rows,
)
from tests.support import assert_same_rows

MODEL = build_subword_model(
    {"▁": -2, "a": -1, "b": -1.5, "▁a": -2.5, "ab": -3, "aba": -2, "é": -4}
)
PIECE_PROBABILITIES = dict(zip(MODEL.pieces, np.exp(MODEL.log_probabilities)))


def iter_segmentations(remaining: bytes) -> Iterator[list[bytes]]:
    if not remaining:
        yield []
    for end in range(1, len(remaining) + 1):
        if remaining[:end] in PIECE_PROBABILITIES:
            yield from (
                [remaining[:end], *tail] for tail in iter_segmentations(remaining[end:])
            )


def get_weighted_segmentations(text: str) -> list[tuple[list[bytes], float]]:
    normalized = "".join(f" {word}" for word in reference_tokenize(text)).encode()
    return [
        (pieces, math.prod(map(PIECE_PROBABILITIES.get, pieces)))
        for pieces in iter_segmentations(normalized)
    ]


def reference_scores(
    train_texts: list[str | None], text: str | None
) -> tuple[int, int, float]:
    counts = Counter(
        token
        for train_text in train_texts
        for token in [*reference_tokenize(train_text), None]
    )
    tokens = [*reference_tokenize(text), None]
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def test_score_sums_over_all_segmentations():
    texts = ["", "a", "ABAba\t\tab ", "é ü", "abab a\nb"]
    eos_probability = math.exp(MODEL.log_probabilities[-1])
    expected = [
        math.log10(
            eos_probability * sum(weight for _, weight in get_weighted_segmentations(t))
        )
        for t in texts
    ]
    assert MODEL.scorer()(pa.array(texts)).to_pylist() == pytest.approx(
        expected, rel=1e-12
    )
    assert np.exp(MODEL.log_probabilities).sum() == pytest.approx(1)


def test_expected_counts_are_weighted_by_segmentation_probability():
    word_counts = {"abab": 3, "é": 1, "ba": 2}
    expected = Counter()
    for word, count in word_counts.items():
        total = sum(weight for _, weight in get_weighted_segmentations(word))
        for segmentation, weight in get_weighted_segmentations(word):
            for piece in segmentation:
                expected[piece] += count * weight / total
    lattice = Lattice(
        Trie(MODEL.pieces), MODEL.log_probabilities[:-1], pa.array(word_counts)
    )
    actual = lattice.expected_counts(np.array([*word_counts.values()]))
    assert actual.tolist() == pytest.approx([expected[piece] for piece in MODEL.pieces])


def test_full_cache_returns_correct_values_and_slices_cover_all_texts():
    length_cache = WordCache(
        lambda words: pa.array(map(len, words.to_pylist()), pa.int64()), capacity=3
    )
    texts = pa.array(["a bb", " bb ccc\n", "", "dddd a eeeee", "dddd"])
    batches = [
        split_words(texts[text_slice]) for text_slice in iter_text_slices(texts, size=6)
    ]
    totals = [words.total(length_cache(words.distinct).to_numpy()) for words in batches]
    assert len(batches) > 2 and np.concatenate(totals).tolist() == [3, 5, 0, 10, 4]


@pytest.mark.parametrize("trained_on", [0, 24])
def test_word_counts_are_exact_for_common_and_rare_words(spark, trained_on):
    rows = [
        (1, None),
        (2, ""),
        (None, "É é </s>"),
        (3, "x" * 20_000),
        *[(4, "Twice twice")] * 2,
    ]
    rows += [(n, generate_text(n)) for n in range(10, 30)] + [
        (5, generate_text(5, 20_000))
    ]
    counts = count_words(create_documents_df(spark, rows[:trained_on]), max_common=20)
    subword_score = MODEL.score("text").alias("score")
    scored_rows = counts.score(
        create_documents_df(spark, rows), "doc_id", subword_score
    ).collect()
    train_texts = [text for _, text in rows[:trained_on]]
    expected = [(doc_id, *reference_scores(train_texts, text)) for doc_id, text in rows]
    assert_same_rows([(row[0], *row[2:]) for row in scored_rows], expected)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_adaptation_improves_only_in_domain_scores(spark):
    base_model = read_subword_model(vocabulary_path("piece_bpe_32k.model"))
    adapted_model = base_model.adapted(
        count_words(
            create_documents_df(spark, [(n, generate_text(n)) for n in range(100)])
        )
    )
    texts = pa.array(
        [generate_text(500), "the committee will publish its report in the spring"]
    )
    gains = (
        adapted_model.scorer()(texts).to_numpy() - base_model.scorer()(texts).to_numpy()
    )
    assert adapted_model.pieces == base_model.pieces and gains[0] > 0 > gains[1]


def test_empty_corpus_leaves_model_unchanged_and_returns_no_scores(spark):
    counts = count_words(create_documents_df(spark, []))
    assert MODEL.adapted(counts).log_probabilities == pytest.approx(
        MODEL.log_probabilities
    )
    assert counts.score(create_documents_df(spark, []), "doc_id").isEmpty()


def test_stored_corpus_scores_exclude_held_out_split_from_training(spark, tiny_dir):
    texts = {row["doc_id"]: row["text"] for row in read_raw_rows(tiny_dir, "documents")}
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(b"%d" % doc_id) % 5 != 1
    }
    train_tokens = sum(
        len(reference_tokenize(text)) + 1 for text in train_texts.values()
    )
    scored_rows = queries.language_model_scores(spark, tiny_dir).collect()
    assert {row.doc_id: row.held_out for row in scored_rows} == {
        doc_id: doc_id not in train_texts for doc_id in texts
    }
    for row in scored_rows[::20]:
        expected = reference_scores([*train_texts.values()], texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
        assert row.train_tokens == train_tokens and row.score < 0


def test_map_texts_bounds_arrow_batch_size(spark):
    def get_batch_sizes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.get_total_buffer_size()] * len(texts), pa.int64())

    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('word ', 20000 + int(id)) AS text"
    )
    sizes = texts_df.select(
        map_texts("text", lambda: get_batch_sizes, "long")
    ).collect()
    assert max(size for (size,) in sizes) < 4 << 20
