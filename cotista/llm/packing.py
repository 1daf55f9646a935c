"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition keeps a fixed number of windows (bins) open. A piece is placed in the window with the
least remaining space that fits it; if none fits, the fullest window is emitted and a new one is
opened. Only the windows still open at the end of a partition are shuffled, to be merged with those
of a few other partitions. See Csirik and Johnson, "Bounded Space On-Line Bin Packing" (2001).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cotista.llm.arrays import lengths_to_offsets
from cotista.llm.token_ids import TextEncoder
from cotista.llm.words import (
    clean_text,
    limit_arrow_batch_size,
    cache_per_worker,
    split_batches,
)
from cotista.runtime import materialize

_ID_BYTES = 4
_PARTITIONS_PER_MERGE = 16
_WINDOWS_PER_BATCH = 512
# A sequence id has the partition id in its high bits and a counter in its low bits. Merged
# sequences use the upper half of the counter range.
_COUNTER_BITS = 33

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_key": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing."""

    capacity: int = 2048
    """Maximum number of tokens per sequence."""
    open_windows: int = 128
    """Maximum number of open sequences per partition; higher values split fewer documents."""
    max_gap: int = 16
    """Maximum unused tokens in an evicted window. Larger gaps are filled by splitting the incoming
    piece. Set to ``capacity`` to split only documents that are longer than a sequence."""

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1 or self.max_gap < 0:
            raise ValueError(
                "capacity and open_windows must be positive, and max_gap not negative"
            )


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_key: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, begin: int, end: int) -> Piece:
        ids = self.ids[begin * _ID_BYTES : end * _ID_BYTES]
        return self._replace(start=self.start + begin, ids=ids)


class Window(NamedTuple):
    """The pieces of one sequence; ``leftover`` is set if it was still open when the input ended."""

    pieces: list[Piece]
    leftover: bool = False


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    ``docs`` requires ``doc_id`` and ``text``; other columns are ignored. Each document is encoded
    as its token ids followed by ``end_id``, so null or empty text produces only ``end_id``. Long
    documents span several sequences. Every row is packed, including duplicates and rows with a null
    id; ``doc_key`` is a surrogate key that distinguishes them. Best-fit ties go to the most
    recently used window. Empty input produces an empty result.

    Besides ``doc_id`` and ``doc_key``, the result has ``doc_tokens``, ``start`` (the piece's token
    offset in the document), ``ids`` (little-endian uint32), ``length``, ``sequence_id`` and
    ``offset``. Sequence ids are unique but not consecutive.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(lambda: TextEncoder(tokenizer_json))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _COUNTER_BITS
        documents = _tokenize_documents(batches, get_encoder(), end_id, count(first_id))
        return _to_record_batches(pack_best_fit(documents, packing), first_id)

    def merge_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        first_partition = key[0].as_py() * _PARTITIONS_PER_MERGE
        first_id = (2 * first_partition + 1) << (_COUNTER_BITS - 1)
        pieces = list(map(Piece, *(table[name].to_pylist() for name in Piece._fields)))
        return pa.Table.from_batches(
            _to_record_batches(merge_leftovers(pieces, packing), first_id)
        )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), clean_text("text").alias("text")
    )
    # Packing depends on row order, so materialize it to keep reads consistent across task retries.
    packed_df = materialize(
        texts_df.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))
    )
    group_key = F.expr(
        f"shiftright(sequence_id, {_COUNTER_BITS}) DIV {_PARTITIONS_PER_MERGE}"
    )
    leftover_groups = (
        packed_df.where("leftover").withColumn("group", group_key).groupBy("group")
    )
    merged_df = leftover_groups.applyInArrow(merge_group, packed_df.schema)
    return packed_df.where("NOT leftover").unionByName(merged_df).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences, padded to ``capacity``.

    The result has ``sequence_id``, the unpadded ``length``, the piece ``offsets`` and ``ids``.
    A sequence whose length is a power of two has its own batch shape and is not padded.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    length = F.col("length")
    padded_length = (
        F.when(F.bit_count(length) == 1, length).otherwise(capacity).cast("int")
    )
    padded_ids = F.rpad(
        ids, padded_length * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    offsets = F.col("parts.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", "length", offsets, padded_ids.alias("ids")
    )


def pack_best_fit(pieces: Iterable[Piece], packing: PackingConfig) -> Iterator[Window]:
    """Pack pieces in input order by best fit, marking windows still open at the end as leftover."""
    free_space: list[int] = []  # Sorted ascending, so the fullest window comes first
    windows: list[list[Piece]] = []
    for input_piece in pieces:
        for begin in range(0, input_piece.length, packing.capacity):
            piece = input_piece.part(begin, begin + packing.capacity)
            if piece.length == packing.capacity:
                yield Window([piece])
                continue
            if (
                len(free_space) == packing.open_windows
                and free_space[-1] < piece.length
            ):
                gap = free_space.pop(0)
                fullest_window = windows.pop(0)
                if gap > packing.max_gap:
                    fullest_window.append(piece.part(0, gap))
                    piece = piece.part(gap, piece.length)
                yield Window(fullest_window)
            best_index = bisect_left(free_space, piece.length)
            fits = best_index < len(free_space)
            remaining, window = (
                (free_space.pop(best_index), windows.pop(best_index))
                if fits
                else (packing.capacity, [])
            )
            window.append(piece)
            remaining -= piece.length
            if remaining == 0:
                yield Window(window)
            else:
                insert_index = bisect_left(free_space, remaining)
                free_space.insert(insert_index, remaining)
                windows.insert(insert_index, window)
    yield from (Window(window, leftover=True) for window in windows)


def merge_leftovers(pieces: list[Piece], packing: PackingConfig) -> Iterator[Window]:
    """Repack by best-fit decreasing, then merge underfilled windows, splitting pieces if needed."""
    pieces = sorted(
        pieces, key=lambda piece: (-piece.length, piece.doc_key, piece.start)
    )
    pieces_to_repack: list[Piece] = []
    for window in pack_best_fit(pieces, replace(packing, open_windows=len(pieces) + 1)):
        if (
            packing.capacity - sum(piece.length for piece in window.pieces)
            > packing.max_gap
        ):
            pieces_to_repack += window.pieces
        else:
            yield Window(window.pieces)
    for window in pack_best_fit(pieces_to_repack, replace(packing, open_windows=1)):
        yield Window(window.pieces)


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    doc_keys: Iterator[int],
) -> Iterator[Piece]:
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")
    for batch in split_batches(batches):
        ids, lengths = encoder(batch["text"])
        ids = ids.astype("<u4", copy=False)
        offsets = lengths_to_offsets(lengths).tolist()
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            yield Piece(
                doc_id,
                next(doc_keys),
                stop - start + 1,
                0,
                ids[start:stop].tobytes() + end_bytes,
            )


def _to_record_batches(
    windows: Iterator[Window], first_id: int
) -> Iterator[pa.RecordBatch]:
    numbered_windows = enumerate(windows, first_id)
    while chunk := list(islice(numbered_windows, _WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, window in chunk:
            offset = 0
            for piece in window.pieces:
                rows.append(
                    (*piece, piece.length, sequence_id, offset, window.leftover)
                )
                offset += piece.length
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_PIECES_SCHEMA
        )
