"""Pack tokenized documents into training sequences using online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of sequences open and places each piece in the one it fits most tightly. If the
piece fits none and the limit on open sequences is reached, the fullest is emitted. Only sequences still open at the end
of a partition are shuffled, to be repacked with the leftovers of other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial
from itertools import count
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    Columns,
    map_partitions,
    deduplicate_by_id,
    sanitize_text,
)
from tickloom.llm.tokenizer_file import Encoder, TokenizerFile
from tickloom.sources.workspace import materialize

_PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, token_ids binary, sequence_id long, offset long"
_ID_BYTES = 4

# Sequence id layout, from high to low bits: partition id, one bit for the pass, per-task counter.
_TASK_SHIFT = 33
_SECOND_PASS_OFFSET = 1 << 32

# Number of partitions whose leftovers are repacked together. Spark may coalesce more if they are small.
_PARTITIONS_PER_MERGE = 4


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int
    start: int
    doc_tokens: int
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // _ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        ids = self.token_ids[start * _ID_BYTES : end * _ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    *,
    sequence_length: int = 1024,
    end_id: int = 0,
    open_sequences: int = 256,
    max_padding: int = 4,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack the tokens into sequences, returning one row per piece.

    A piece holds ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at ``start``, as ``token_ids``
    (little-endian uint32). It is placed at ``offset`` in sequence ``sequence_id``. Sequence ids are not consecutive.

    Documents longer than a sequence are split. They are also split to fill a sequence that would otherwise be emitted
    with more than ``max_padding`` free slots, so only the last sequence of each leftover merge can exceed that limit.

    A null or empty text produces one piece containing only ``end_id``. Rows with a null id are dropped, and duplicate
    ids keep the lexicographically greatest text. Other columns are ignored, and empty input returns no rows.
    """
    if min(sequence_length, open_sequences) < 1:
        raise ValueError("sequence_length and open_sequences must be positive")
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitize_text())
    )
    new_packer = partial(BestFitPacker, sequence_length, open_sequences, max_padding)
    first_pass = partial(_pack_texts, tokenizer, end_id, new_packer)
    # Packing depends on row order within a partition. Materialize it so that retries cannot change the sequences.
    packed = materialize(map_partitions(texts, _PIECE_SCHEMA, first_pass))

    merge_group = F.shiftright("sequence_id", _TASK_SHIFT) / _PARTITIONS_PER_MERGE
    leftovers = packed.filter("offset IS NULL").repartition(F.floor(merge_group))
    longest_first = leftovers.sortWithinPartitions(
        F.length("token_ids").desc(), "doc_id", "start"
    )
    repacked = map_partitions(
        longest_first.select(*Piece._fields),
        _PIECE_SCHEMA,
        partial(_pack_leftovers, new_packer),
    )
    length = (F.length("token_ids") / _ID_BYTES).cast("long").alias("length")
    pieces = packed.filter("offset IS NOT NULL").union(materialize(repacked))
    return pieces.select(
        "doc_id", "start", length, "doc_tokens", "sequence_id", "offset", "token_ids"
    )


def assemble_sequences(
    pieces: DataFrame, *, sequence_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``n_tokens`` (excluding padding) and ``token_ids``.

    Each sequence is padded to ``sequence_length`` unless its unpadded length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))[
        "token_ids"
    ]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            sorted_pieces, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
    )
    padded = F.rpad(
        "token_ids",
        sequence_length * _ID_BYTES,
        F.lit(padding_id.to_bytes(_ID_BYTES, "little")),
    )
    return sequences.withColumn(
        "token_ids",
        F.when(F.bit_count("n_tokens") == 1, F.col("token_ids")).otherwise(padded),
    )


class BestFitPacker:
    """Best-fit bin packer with a bounded number of open sequences, sorted by remaining capacity."""

    def __init__(
        self, sequence_length: int, open_sequences: int, max_padding: int, first_id: int
    ):
        self._length = sequence_length
        self._most_open = open_sequences
        self._max_padding = max_padding
        self._ids = count(first_id)
        self._open: list[tuple[int, list[Piece]]] = []
        self._rows: list[tuple] = []

    def add(self, piece: Piece) -> None:
        for start in range(0, piece.length, self._length):
            self._place(piece.part(start, start + self._length))

    def close_all(self) -> None:
        """Repack the emptiest open sequence into the others until one remains, then emit it as is."""
        while len(self._open) > 1:
            _, pieces = self._open.pop()
            for piece in pieces:
                self._most_open = max(len(self._open), 1)
                self._place(piece)
        if self._open:
            self._emit(self._open.pop()[1])

    def give_up_open(self) -> None:
        """Emit the pieces of all open sequences with a null offset, marking them for repacking."""
        while self._open:
            sequence_id = next(self._ids)
            self._rows += [(*piece, sequence_id, None) for piece in self._open.pop()[1]]

    def take_rows(self) -> Iterator[Columns]:
        """Yield the pieces emitted since the last call, if any, as one columnar batch."""
        rows, self._rows = self._rows, []
        if rows:
            yield list(zip(*rows))

    def _place(self, piece: Piece) -> None:
        best_idx = bisect_left(self._open, piece.length, key=itemgetter(0))
        if (
            best_idx == len(self._open) >= self._most_open
            and piece.length < self._length
        ):
            free_slots, pieces = self._open.pop(0)
            if free_slots > self._max_padding:
                pieces.append(piece.part(0, free_slots))
                piece = piece.part(free_slots, piece.length)
            self._emit(pieces)
            best_idx = bisect_left(self._open, piece.length, key=itemgetter(0))
        free_slots, pieces = (
            self._open.pop(best_idx)
            if best_idx < len(self._open)
            else (self._length, [])
        )
        pieces.append(piece)
        if free_slots == piece.length:
            self._emit(pieces)
        else:
            insort(self._open, (free_slots - piece.length, pieces), key=itemgetter(0))

    def _emit(self, pieces: list[Piece]) -> None:
        sequence_id, offset = next(self._ids), 0
        for piece in pieces:
            self._rows.append((*piece, sequence_id, offset))
            offset += piece.length


def _pack_texts(
    tokenizer: TokenizerFile,
    end_id: int,
    new_packer: partial[BestFitPacker],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encoder = Encoder(tokenizer, tokenizer.library_merges())
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")
    packer = new_packer(TaskContext.get().partitionId() << _TASK_SHIFT)
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"]).to_pylist()
        ):
            packer.add(Piece(doc_id, 0, len(ids) // _ID_BYTES + 1, ids + end_bytes))
        yield from packer.take_rows()
    packer.give_up_open()
    yield from packer.take_rows()


def _pack_leftovers(
    new_packer: partial[BestFitPacker], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    packer = new_packer(
        TaskContext.get().partitionId() << _TASK_SHIFT | _SECOND_PASS_OFFSET
    )
    for batch in batches:
        for row in batch.to_pylist():
            packer.add(Piece(**row))
        yield from packer.take_rows()
    packer.close_all()
    yield from packer.take_rows()
