"""Tokenize texts into words, in slices of a few megabytes.

A word is a sequence of characters other than ASCII whitespace. Most words in a corpus repeat, so
words are dictionary-encoded: operators process each distinct word once and map the result back to
its occurrences with array lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ArrayFunction = Callable[[pa.Array], pa.Array]
Tool = TypeVar("Tool")

_SLICE_BYTES = 4 << 20
# A batch includes the row that crosses this limit, so leave headroom to usually fit in one slice.
_BATCH_BYTES = 3 << 20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_BYTES = 24 << 20


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    distinct: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """For each occurrence, its index in ``distinct``."""
    owners: np.ndarray
    """For each occurrence, the index of the text that contains it."""
    counts: np.ndarray
    """The word count of each text."""

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one per distinct word) over the word occurrences in each text."""
        return np.bincount(
            self.owners, word_values[self.codes], len(self.counts)
        ).astype(float)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace; a null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and keep only its letters and combining marks; empty if none remain."""
    lowered = pc.utf8_lower(words)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowered))
    cleaned = pc.replace_substring_regex(
        lowered.filter(has_non_alpha), r"^\PL+|[^\pL\pM]+", ""
    )
    return pc.replace_with_mask(lowered, has_non_alpha, cleaned)


def encode_with_boundaries(
    words: pa.Array, prefix: str, suffix: str
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap words in boundary markers; return the concatenated UTF-8 bytes and per-word lengths."""
    wrapped = pc.binary_join_element_wise(prefix, words.cast(pa.string()), suffix, "")
    lengths = pc.binary_length(wrapped).to_numpy()
    return np.frombuffer(wrapped.buffers()[2] or b"", np.uint8, lengths.sum()), lengths


def lookup_indices(distinct: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each distinct word in a larger ``vocabulary``, or -1 if it is missing."""
    # Arrow rehashes the second argument on every call, so pass the shorter array there.
    reverse_indices = pc.index_in(vocabulary, distinct).fill_null(-1).to_numpy()
    indices = np.full(len(distinct), -1)
    indices[reverse_indices[reverse_indices >= 0]] = np.flatnonzero(
        reverse_indices >= 0
    )
    return indices


class WordCache:
    """Memoize an expensive per-word function in bounded memory.

    Frequent words tend to appear early, so a full cache stops adding entries instead of evicting.
    """

    def __init__(self, compute: ArrayFunction, capacity: int = _MAX_CACHED_WORDS):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, distinct: pa.Array) -> pa.Array:
        distinct = distinct.cast(pa.string())
        indices = lookup_indices(distinct, self._words)
        is_new = indices < 0
        new_words = distinct.filter(is_new)
        indices[is_new] = len(self._words) + np.arange(len(new_words))
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        cache_bytes = self._words.nbytes + new_words.nbytes + values.nbytes
        if len(values) <= self._capacity and cache_bytes <= _MAX_CACHED_BYTES:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(indices)


def iter_text_slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, about ``size`` bytes each, to bound a task's working memory."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    total = end_offsets.max(initial=0) + 1
    boundaries = (
        np.flatnonzero(np.diff(end_offsets * -(-total // size) // total)) + 1
    ).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    By default a batch of texts is tens of megabytes, and the JVM and the Python worker each hold
    several off-heap copies. Plans are evaluated lazily, so the setting must stay on the session.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            yield batch[text_slice]
            pa.default_memory_pool().release_unused()


def clean_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cache_per_worker(factory: Callable[[], Tool]) -> Callable[[], Tool]:
    """Cache the result of ``factory`` across a stage's tasks that run in the same Python worker."""
    # A worker caches a broadcast variable's value for as long as its tasks use that broadcast.
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> Tool:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def map_texts(
    text: Column | str,
    func_factory: Callable[[], ArrayFunction],
    result_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply a function to slices of a text column; ``func_factory`` builds it once per worker."""
    limit_arrow_batch_size(SparkSession.active())
    get_func = cache_per_worker(func_factory)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = []
        for text_slice in iter_text_slices(texts, slice_bytes):
            results.append(get_func()(texts[text_slice]))
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # The UDF is deterministic; the flag only stops Spark from inlining the call at each reference.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(
        clean_text(text)
    )
