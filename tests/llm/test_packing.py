from __future__ import annotations

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cotista.llm import packing, queries
from cotista.llm.packing import PackingConfig, Piece
from cotista.llm.token_ids import TextEncoder, vocabulary_path
from tests.llm.corpus import create_documents_df, generate_text, read_raw_rows

TEXT_FRAGMENTS = [
    "It",
    "'s",
    "J",
    "̌",
    "É",
    "ß",
    "İ",
    "Σ",
    "7",
    "梦",
    "😀",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [
    " ",
    "\t",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    ".",
    ",",
    "!",
    "word",
]


@pytest.fixture(scope="module")
def path() -> str:
    return vocabulary_path("word_bpe_49k.json")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(vocabulary_path(request.param)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    assert encoder.by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


def make_pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(n, n, length, 0, bytes(4 * length)) for n, length in enumerate(lengths)
    ]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window.pieces] for window in windows]


def encode_token_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
    ).tobytes()


def get_contiguous_lengths(rows, group_col: str, offset_col: str) -> dict[int, int]:
    """Return the length of each document or sequence, asserting its pieces are contiguous from 0."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        assert row[offset_col] == end_offsets[row[group_col]] and row.length > 0
        end_offsets[row[group_col]] += row.length
    return end_offsets


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, lengths = encoder(pa.array(texts, pa.string()))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_best_fit_picks_tightest_window_and_evicts_fullest():
    windows = list(
        packing.pack_best_fit(
            make_pieces(5, 7, 2, 6, 4), PackingConfig(10, 2, max_gap=10)
        )
    )
    assert get_piece_lengths(windows) == [[7, 2], [6, 4], [5]]
    assert [window.leftover for window in windows] == [False, False, True]


def test_underfilled_window_is_filled_before_it_is_emitted():
    assert get_piece_lengths(
        packing.pack_best_fit(make_pieces(6, 6), PackingConfig(10, 1, max_gap=1))
    ) == [[6, 4], [2]]


def test_leftovers_are_merged_without_unnecessary_splits():
    merged = packing.merge_leftovers(
        make_pieces(3, 6, 7, 4), PackingConfig(10, 2, max_gap=0)
    )
    assert sorted(get_piece_lengths(merged)) == [[6, 4], [7, 3]]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 5))
def test_open_windows_and_padding_are_bounded(lengths, max_open_windows):
    config = PackingConfig(32, max_open_windows, max_gap=2)
    windows = list(packing.pack_best_fit(make_pieces(*lengths), config))
    leftover_windows = [window for window in windows if window.leftover]
    assert len(leftover_windows) <= max_open_windows
    merged = packing.merge_leftovers(
        [p for window in leftover_windows for p in window.pieces], config
    )
    window_lengths = sorted(
        map(
            sum,
            get_piece_lengths([w for w in windows if not w.leftover] + list(merged)),
        )
    )
    assert sum(window_lengths) == sum(lengths)
    assert all(30 <= length <= 32 for length in window_lengths[1:])


def test_edge_case_documents_round_trip_through_sequences(spark, path):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(3, 20_000)),
        *[(4, generate_text(4))] * 3,
    ]
    pieces_df = packing.pack_documents(
        create_documents_df(spark, rows), path, 1, PackingConfig(100, 2, max_gap=3)
    )
    pieces = pieces_df.collect()
    tokenizer = Tokenizer.from_file(path)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(pieces_df, 100, 9).collect()
    }
    restored = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = sequences[piece.sequence_id].ids[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        restored[piece.doc_key] += ids
    assert sorted(restored.values()) == sorted(
        encode_token_bytes(tokenizer, text) for _, text in rows
    )
    for sequence in sequences.values():
        padding = 0 if sequence.length.bit_count() == 1 else 100 - sequence.length
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.length :].tolist()
            == [9] * padding
        )


def test_empty_input_returns_no_pieces(spark, path):
    assert packing.pack_documents(create_documents_df(spark, []), path, 1).isEmpty()


def test_stored_corpus_is_packed_losslessly_with_bounded_padding(spark, tiny_dir, path):
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    tokenizer = Tokenizer.from_file(path)
    raw_rows = read_raw_rows(tiny_dir, "documents")
    ids = {
        row["doc_id"]: encode_token_bytes(tokenizer, row["text"]) for row in raw_rows
    }
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids[doc_id]) // 4 for doc_id in ids
    }
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id]) // 4
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
    sequence_lengths = sorted(
        get_contiguous_lengths(pieces, "sequence_id", "offset").values()
    )
    assert sequence_lengths[1] >= 2048 - 16 and sequence_lengths[-1] <= 2048
