"""Encode texts as token ids using the vocabulary file of a public tokenizer."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cotista.llm.arrays import to_list_array, flatten
from cotista.llm.words import WordCache, split_words

# Lowercase Latin-1 letters, which NFC and NFKC normalization leave unchanged.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[A-ZÀ-ÖØ-Þ{_LETTERS}]+[{_PUNCTUATION}]?$"
_PROBE_TEXT = f"It's  a\tSmall, naïve\nprobe: 12 words; ÉTÉ! Why? So.\r\n{_LETTERS}"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class TextEncoder:
    """Encodes texts exactly as the ``tokenizers`` definition does, without special tokens.

    A tokenizer that ignores case and whitespace and splits off punctuation gives a word the same
    ids regardless of context. For such tokenizers, each distinct word is encoded only once and
    plain words are passed directly to the underlying model, which is many times faster. A probe
    text is used to detect whether this fast path applies.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(letter): self._as_the_model_spells(letter) for letter in _LETTERS
        }
        self._known_ids = WordCache(self._encode_parts)
        self.by_word = self._encode_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._encode(_PROBE_TEXT)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.by_word:
            return self._encode_by_word(texts)
        return _flatten_id_lists(map(self._encode, texts.to_pylist()))

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.distinct)
        ).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, lengths = flatten(
            self._known_ids(parts.dictionary).take(interleaved_indices)
        )
        lengths = lengths[::2] + lengths[1::2]
        ordered_ids = to_list_array(ids, lengths).take(words.codes).flatten()
        return ordered_ids.to_numpy(), words.total(lengths).astype(np.int64)

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize

        def encode(part: str, is_plain: bool) -> list[int]:
            if not is_plain:
                return self._encode(part)
            pretokenized = part if part.isascii() else part.translate(self._spelling)
            return [token.id for token in tokenize(pretokenized)]

        plain_mask = pc.match_substring_regex(parts, f"^[{_LETTERS}]+$")
        arguments = (
            column.to_numpy(zero_copy_only=False).tolist()
            for column in (parts, plain_mask)
        )
        return to_list_array(*_flatten_id_lists(map(encode, *arguments)))

    def _as_the_model_spells(self, letter: str) -> str:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return letter
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Lowercase plain words and split off their trailing punctuation; leave others unchanged."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    trimmed = pc.ascii_rtrim(words, _PUNCTUATION)
    has_punctuation = pc.and_(is_plain, pc.not_equal(trimmed, words))
    punctuation = pc.if_else(has_punctuation, pc.utf8_slice_codeunits(words, -1), "")
    return [pc.if_else(is_plain, pc.utf8_lower(trimmed), words), punctuation]


def _flatten_id_lists(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = array("I"), array("q")
    for id_list in id_lists:
        ids.fromlist(id_list)
        lengths.append(len(id_list))
    return np.array(ids, np.uint32), np.array(lengths, np.int64)
