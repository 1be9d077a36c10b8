"""Packing tokenised documents into as few sequences as possible, by bounded-space best fit.

Each worker keeps a fixed number of sequences open. A piece goes where it
leaves least room; if it fits nowhere, a new sequence opens and, at the limit,
the fullest one closes. Only documents longer than a sequence are cut, so a
sequence ends where a document does.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.packing import load_tokenizer
from panelcast.session import stored

OPEN_SEQUENCES = 1024
SORTED_DOCUMENTS = 1000  # documents whose pieces are placed longest first
_PIECE = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
_PLACE = [("sequence_id", pa.int64()), ("offset", pa.int64()), ("loose", pa.bool_())]
_SCHEMA = pa.schema(_PIECE + _PLACE)
_SQL_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint, loose boolean"


class OpenSequences:
    """Open sequences by their free room; bit n of ``free`` is set if one has room for exactly n more tokens.

    ``place`` returns the sequences that close: each a list of the pieces placed in it.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.free, self.count = 0, 0
        self.by_room: dict[int, list[list]] = defaultdict(list)

    def _take(self, room: int) -> list:
        sequences = self.by_room[room]
        sequence = sequences.pop()
        if not sequences:
            self.free ^= 1 << room
        self.count -= 1
        return sequence

    def place(self, length: int, piece) -> list[list]:
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, []
        sequence.append(piece)
        room -= length
        if not room:
            return [sequence]
        closed = []
        if self.count == self.most:
            closed.append(self._take((self.free & -self.free).bit_length() - 1))
        self.by_room[room].append(sequence)
        self.free |= 1 << room
        self.count += 1
        return closed

    def rest(self) -> Iterator[tuple[int, list]]:
        """The sequences still open, with their free room."""
        for room, sequences in sorted(self.by_room.items()):
            for sequence in sequences:
                yield room, sequence


def cut_pieces(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece: full sequences, but for the first piece, which takes what is left over."""
    first = n_tokens % capacity
    return ([(0, first)] if first else []) + [(s, capacity) for s in range(first, n_tokens, capacity)]


def _pack(pieces: Iterator[list[tuple]], capacity: int, most: int, loose_room: int, base: int) -> Iterator[pa.RecordBatch]:
    """Place groups of pieces, each (doc_id, piece, start, length, ids), and return those of closed sequences.

    Sequences that end with ``loose_room`` or more tokens free are marked loose.
    """
    sequences, rows, number = OpenSequences(capacity, most), [], base << 33

    def close(sequence: list, loose: bool) -> None:
        nonlocal number
        offset = 0
        for piece in sequence:
            rows.append((*piece, number, offset, loose))
            offset += piece[3]
        number += 1

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, schema=_SCHEMA)

    for group in pieces:
        for piece in sorted(group, key=lambda p: -p[3]):
            for sequence in sequences.place(piece[3], piece):
                close(sequence, False)
        if rows:
            yield batch()
    for room, sequence in sequences.rest():
        close(sequence, room >= loose_room)
    if rows:
        yield batch()


def _tokenised(tokenizer_path: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[list[tuple]]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        tokenise = load_tokenizer(tokenizer_path)
        for batch in batches:
            for low in range(0, batch.num_rows, SORTED_DOCUMENTS):
                group = []
                for doc, text in zip(*(c.slice(low, SORTED_DOCUMENTS) for c in batch.columns)):
                    ids = np.append(tokenise(text.as_py() or ""), end_id).astype("<u4")
                    for i, (start, length) in enumerate(cut_pieces(len(ids), capacity)):
                        group.append((doc.as_py(), i, start, length, ids[start : start + length].tobytes()))
                yield group

    return run


def _stored_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    for batch in batches:
        yield list(zip(*(c.to_pylist() for c in batch.columns)))


def pack_best_fit(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048, open_sequences: int = OPEN_SEQUENCES, parts: int | None = None
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    ``docs`` has a long ``doc_id`` and a ``text``; other columns are ignored.
    Returns one row for each piece: ``doc_id``, ``piece`` (from 0), ``start``
    (tokens of its document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset`` there. A NULL or
    empty text is the end id alone. Repeated rows and rows without an id are
    packed like any other.

    Documents are tokenised and packed where they are read, without a shuffle.
    What the workers' last sequences hold, if those aren't full, is packed once
    more by ``parts`` tasks, by default one for every 64 times the open
    sequences that are left over.
    """
    read, loose_room = _tokenised(tokenizer_path, end_id, capacity), max(1, capacity // 64)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack(read(batches), capacity, open_sequences, loose_room, TaskContext.get().partitionId())

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack(_stored_pieces(batches), capacity, open_sequences, capacity, (1 << 29) + TaskContext.get().partitionId())

    packed = stored(docs.select("doc_id", "text").mapInArrow(first, _SQL_SCHEMA), "packed")
    loose = packed.where("loose")
    if parts is None:
        left_over = loose.agg(F.count_distinct("sequence_id")).first()[0]
        parts = 1 + left_over // (64 * open_sequences)
    pieces = [n for n, _ in _PIECE]
    loose = loose.select(*pieces).repartition(parts, "doc_id", "piece").sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return packed.where("not loose").union(loose.mapInArrow(again, _SQL_SCHEMA)).drop("loose")
