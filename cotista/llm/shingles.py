"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cotista.llm.arrays import lengths_to_offsets
from cotista.llm.words import split_words

# The odd multiplier of the SplitMix64 finalizer.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each ASCII-lowercased text's word n-grams.

    A text with fewer than ``n`` words has a single shingle covering all of them. A text with no
    words has no shingles.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that one with fewer than n words still forms a complete shingle.
    padded = np.zeros(len(words.codes) + n * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + n * words.owners] = hashes[words.codes]
    shingles = np.zeros(max(0, len(padded) - n), np.uint64)
    for offset in range(n):
        shingles += padded[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(31)
    shingles = shingles.view(np.int64)
    starts = lengths_to_offsets(words.counts + n).tolist()
    lengths = np.maximum(words.counts - n + 1, words.counts > 0).tolist()
    return [
        _sorted_unique(shingles[start : start + length])
        for start, length in zip(starts, lengths)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
