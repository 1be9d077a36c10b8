"""Removal of long byte strings that a corpus repeats, within and across documents.

The first occurrence of a repeated string stays, later ones go. A sparse
suffix array finds them: suffixes start at anchors, which equal strings share
(``anchors``), so the work is split by anchor gram and no task sorts the corpus.

1. Each anchor sends hashes of its gram and of its surroundings. Of anchors
   with equal surroundings all but the first are repeats; batches settle that
   among their own rows first, so a passage in a third of all documents sends
   one row a batch.
2. Where one gram has different surroundings, those bytes are fetched and
   grouped by gram. A stack scan over the sorted suffixes and their common
   prefixes gives the interval tree; occurrences of an interval that also
   differ on their left are a maximal repeat, reported with all of them.
3. A gram with very many different surroundings would be too much for a task.
   The strings that hold it are hashed instead, and Spark finds the first of
   each by an aggregation and a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from panelcast.llm.anchors import find_anchors, surroundings
from panelcast.session import shuffle_partitions, stored

GRAM = 24
SETTLED, COMPARE, SPLIT = 0, 1, 2
_FIELDS = (("gram", np.uint64), ("around", np.uint64), ("doc", np.int64), ("at", np.uint32))


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def prefix_intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals of sorted strings that share a prefix of at least ``least`` bytes, by a stack scan.

    ``common[i]`` is what string i shares with string i + 1. Yields the shared
    length and the half-open range of strings, inner intervals first.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, -1]):
        start = i
        while stack and stack[-1][0] > depth:
            shared, start = stack.pop()
            yield shared, start, i + 1
        if depth >= least and (not stack or stack[-1][0] < depth):
            stack.append((depth, start))


def maximal_repeats(lefts: list[bytes], rights: list[bytes], length: int) -> Iterator[tuple[int, int, list[int]]]:
    """Maximal repeated strings of at least ``length`` bytes through a common anchor, with all their occurrences.

    Occurrence i reads ``lefts[i]`` backwards from its anchor and ``rights[i]``
    onwards. Yields the bytes left and right of the anchor and the occurrences.
    """
    by_right = sorted(range(len(rights)), key=rights.__getitem__)
    shared = [common_prefix(rights[i], rights[j]) for i, j in zip(by_right, by_right[1:])]
    longest = max(map(len, lefts), default=0)
    for right, low, high in prefix_intervals(shared, max(0, length - longest)):
        by_left = sorted(by_right[low:high], key=lefts.__getitem__)
        alike = [common_prefix(lefts[i], lefts[j]) for i, j in zip(by_left, by_left[1:])]
        for left, first, last in prefix_intervals(alike, max(0, length - right)):
            yield left, right, by_left[first:last]


def _later(gram, around, doc, at) -> np.ndarray:
    """Marks rows for which an earlier one has the same gram and surroundings."""
    if not len(gram):
        return np.zeros(0, bool)
    mixed = gram ^ (around * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(mixed)
    same = mixed[order][1:] == mixed[order][:-1]
    rows = order[np.append(same, False) | np.append(False, same)]
    rows = rows[np.lexsort((at[rows], doc[rows], around[rows], gram[rows]))]
    new = np.append(True, (gram[rows][1:] != gram[rows][:-1]) | (around[rows][1:] != around[rows][:-1]))[: len(rows)]
    first = rows[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
    later = np.zeros(len(gram), bool)
    later[rows] = (doc[rows] != doc[first]) | (at[rows] != at[first])
    return later


def _packed(*columns: np.ndarray) -> bytes:
    return b"".join(c.astype(kind, copy=False).tobytes() for c, (_, kind) in zip(columns, _FIELDS))


def _unpacked(data: bytes) -> list[np.ndarray]:
    n, at, columns = len(data) // sum(np.dtype(k).itemsize for _, k in _FIELDS), 0, []
    for _, kind in _FIELDS:
        columns.append(np.frombuffer(data, kind, n, at))
        at += n * np.dtype(kind).itemsize
    return columns


def _anchor_rows(length: int, buckets: int):
    """Anchors of each batch of documents, packed by gram bucket; those settled in the batch are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            text, at, gram = find_anchors(texts, length, GRAM)
            around = surroundings(texts, text, at, length, GRAM)
            doc = batch.column(0).to_numpy(zero_copy_only=False)[text]
            later = _later(gram, around, doc, at)
            rows = []
            for settled in (False, True):
                own = np.flatnonzero(later == settled)
                bucket = (gram[own] >> np.uint64(32)) % np.uint64(buckets)
                own = own[np.argsort(bucket, kind="stable")]
                ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))
                for b, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
                    if end > start:
                        part = own[start:end]
                        rows.append((b, settled, _packed(gram[part], around[part], doc[part], at[part])))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("bucket", "settled", "anchors"), r)) for r in rows],
                pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("anchors", pa.binary())]),
            )

    return run


def _settle(group_rows: int):
    """Compare the anchors of all batches: later ones with equal surroundings are settled, the rest must be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []
        for batch in batches:
            for settled, data in zip(batch.column("settled").to_pylist(), batch.column("anchors").to_pylist()):
                columns = _unpacked(data)
                if settled:
                    yield _decided(columns, np.full(len(columns[0]), SETTLED, np.int8))
                else:
                    waiting.append(columns)
        if not waiting:
            return
        columns = [np.concatenate(c) for c in zip(*waiting)]
        waiting.clear()
        order = np.argsort(columns[0])
        same = columns[0][order][1:] == columns[0][order][:-1]
        shared = order[np.append(same, False) | np.append(False, same)]
        columns = [c[shared] for c in columns]
        later = _later(*columns)
        _, group, size = np.unique(columns[0][~later], return_inverse=True, return_counts=True)
        kind = np.full(len(later), SETTLED, np.int8)
        kind[~later] = np.where(size[group] > group_rows, SPLIT, np.where(size[group] > 1, COMPARE, -1))
        yield _decided([c[kind >= 0] for c in columns], kind[kind >= 0])

    return run


def _decided(columns: list[np.ndarray], kind: np.ndarray) -> pa.RecordBatch:
    gram, _, doc, at = columns
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(at.astype(np.int32)), pa.array(kind), pa.array(gram.view(np.int64))], ["doc", "at", "kind", "gram"]
    )


def _fetch(around: Callable[[bytes, int, list[dict]], Iterator[tuple]], fields: list[tuple[str, pa.DataType]]):
    """Rows that ``around`` makes of each text, its id and its anchors."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc, packed, anchors in zip(*(batch.column(i) for i in range(3))):
                yield from around(unpack(packed.as_py()), doc.as_py(), anchors.as_py())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(rows(batches), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*group), fields)], [n for n, _ in fields])

    return run


def _fetch_surroundings(length: int):
    """Bytes around the anchors that must be compared, those before an anchor backwards."""
    reach = length - GRAM

    def around(text: bytes, doc: int, anchors: list[dict]) -> Iterator[tuple]:
        for a in anchors:
            at = a["at"]
            yield a["gram"], doc, at, text[max(0, at - reach) : at][::-1], text[at : at + length]

    return _fetch(around, [("gram", pa.int64()), ("doc", pa.int64()), ("at", pa.int32()), ("left", pa.binary()), ("right", pa.binary())])


def _fetch_strings(length: int):
    """Two hashes of every string of ``length`` bytes that holds one of the anchors."""
    reach = length - GRAM

    def around(text: bytes, doc: int, anchors: list[dict]) -> Iterator[tuple]:
        starts = {s for a in anchors for s in range(max(0, a["at"] - reach), min(a["at"], len(text) - length) + 1)}
        for start in starts:
            string = text[start : start + length]
            yield xxh3_64_intdigest(string) - (1 << 63), xxh64_intdigest(string) - (1 << 63), doc, start

    return _fetch(around, [("hash", pa.int64()), ("check", pa.int64()), ("doc", pa.int64()), ("start", pa.int32())])


def later_strings(strings: DataFrame) -> DataFrame:
    """Rows ``(doc, start)`` of ``strings`` for which an earlier row has the same ``hash`` and ``check``.

    A string may have any number of rows: they are reduced to the first one
    before the shuffle, and no task holds them all.
    """
    place = F.struct("doc", "start")
    firsts = strings.groupBy("hash", "check").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    # Read from files, the first rows are shuffled anew, without which Spark does not split the join's crowded partitions.
    firsts = stored(firsts.select("hash", "check", "first"), "first-strings")
    return strings.join(firsts, ["hash", "check"]).where(place != F.col("first")).select("doc", "start")


def _compare(length: int):
    """Spans of later occurrences within each group of rows with equal grams; rows arrive sorted by gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.Table] = []
        for batch in batches:
            gram = batch.column(0).to_numpy()
            cuts = np.flatnonzero(gram[1:] != gram[:-1]) + 1
            if rest and rest[-1].column(0)[-1].as_py() != gram[0]:
                cuts = np.append(0, cuts)
            whole = pa.Table.from_batches([batch])
            if len(cuts):
                yield from _spans(pa.concat_tables([*rest, whole[: cuts[-1]]]), length)
                rest = []
            rest.append(whole[cuts[-1] if len(cuts) else 0 :])
        if rest:
            yield from _spans(pa.concat_tables(rest), length)

    return run


def _spans(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    gram = rows.column(0).to_numpy()
    if not len(gram):
        return
    cuts = [0, *(np.flatnonzero(gram[1:] != gram[:-1]) + 1).tolist(), len(gram)]
    doc, at, lefts, rights = (rows.column(i).to_pylist() for i in range(1, 5))
    found = []
    for low, high in zip(cuts, cuts[1:]):
        place = list(zip(doc[low:high], at[low:high]))
        reach: dict[int, tuple[int, int]] = {}
        for left, right, members in maximal_repeats(lefts[low:high], rights[low:high], length):
            first = min(place[i] for i in members)
            for i in members:
                if place[i] != first:
                    old = reach.get(i, (0, 0))
                    reach[i] = max(old[0], left), max(old[1], right)
        found += [(place[i][0], place[i][1] - l, place[i][1] + r) for i, (l, r) in reach.items()]
    if found:
        columns = [pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "start", "end"])


def _pack_text(text: Column | str) -> Column:
    """Compress texts before they are shuffled."""

    def of_batch(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3).compress
        return pa.array([None if t is None else pack(t) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "binary")(text)


def repeated_spans(docs: DataFrame, length: int = 100, group_rows: int = 50_000) -> DataFrame:
    """Byte ranges ``(doc, start, end)`` of ``docs`` that repeat an earlier string of at least ``length`` bytes.

    ``docs`` has a long ``doc_id`` and a ``text``. Ranges of a document may
    overlap and reach beyond its ends. Earlier means a smaller id or, within a
    document, a smaller start. Rows that share an id count as one document;
    rows without an id, NULL and short texts repeat nothing. A gram with more
    than ``group_rows`` different surroundings is compared string by string
    instead of in one group.
    """
    spark = docs.sparkSession
    parts = shuffle_partitions(spark)
    texts = docs.where("doc_id is not null and octet_length(text) >= %d" % length).select("doc_id", "text")
    anchors = texts.mapInArrow(_anchor_rows(length, 16 * parts), "bucket int, settled boolean, anchors binary")
    decided = stored(
        anchors.repartition(parts, "bucket").mapInArrow(_settle(group_rows), "doc bigint, at int, kind tinyint, gram bigint"), "anchors"
    )
    reach = length - GRAM
    settled = decided.where(F.col("kind") == SETTLED).select("doc", (F.col("at") - reach).alias("start"), (F.col("at") + length).alias("end"))

    def fetched(kind: int, fetch, schema: str) -> DataFrame:
        wanted = decided.where(F.col("kind") == kind).groupBy("doc").agg(F.collect_list(F.struct("at", "gram")).alias("anchors"))
        packed = texts.select(F.col("doc_id").alias("doc"), _pack_text("text").alias("packed"))
        return packed.join(wanted, "doc").select("doc", "packed", "anchors").mapInArrow(fetch(length), schema)

    surrounding = fetched(COMPARE, _fetch_surroundings, "gram bigint, doc bigint, at int, left binary, right binary")
    compared = surrounding.repartition(parts, "gram").sortWithinPartitions("gram")
    spans = settled.union(compared.mapInArrow(_compare(length), "doc bigint, start int, end int"))
    if decided.where(F.col("kind") == SPLIT).isEmpty():
        return spans
    strings = stored(fetched(SPLIT, _fetch_strings, "hash bigint, check bigint, doc bigint, start int"), "strings")
    return spans.union(later_strings(strings).select("doc", "start", (F.col("start") + length).alias("end")))


def _cut(packed: Column, spans: Column, whole_characters: bool) -> Column:
    """Merge the ranges of each text and drop their bytes."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kind = pa.struct([("kept", pa.binary()), ("removed", pa.list_(span))])

    def of_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        unpack, rows = zstandard.ZstdDecompressor().decompress, []
        for i, packed_text in enumerate(texts.to_pylist()):
            if packed_text is None:
                rows.append(None)
                continue
            text, kept, removed, done = unpack(packed_text), [], [], 0
            if ranges[i].is_valid:
                own = ranges[i].values
                start, end = (own.field(k).to_numpy() for k in range(2))
                order = np.argsort(start)
                start, end = np.maximum(start[order], 0), np.minimum(np.maximum.accumulate(end[order]), len(text))
                new = np.append(True, start[1:] > end[:-1])
                last = np.append(new[1:], True)
                removed = [(s, e) for s, e in zip(start[new].tolist(), end[last].tolist()) if e > s]
            if whole_characters:
                removed = [r for r in (_on_characters(text, *r) for r in removed) if r[1] > r[0]]
            for s, e in removed:
                kept.append(text[done:s])
                done = e
            rows.append({"kept": b"".join([*kept, text[done:]]), "removed": [{"start": s, "end": e} for s, e in removed]})
        return pa.array(rows, kind)

    of_batch.__annotations__ = {"texts": pa.Array, "ranges": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "kept binary, removed array<struct<start:int,end:int>>")(packed, spans)


def _on_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a range so that it splits no UTF-8 character."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def cut_repeats(docs: DataFrame, length: int = 100, group_rows: int = 50_000, whole_characters: bool = False) -> DataFrame:
    """Every row of ``docs`` with ``kept``, the bytes that repeat nothing earlier, and ``removed``, the maximal runs cut.

    Returns two columns: ``row``, a struct of all input columns but the text,
    and ``cut``, a struct of both results, NULL for a NULL text. See
    ``repeated_spans`` for what counts as a repeat. With ``whole_characters``
    cuts shrink to whole UTF-8 characters.
    """
    spans = repeated_spans(docs, length, group_rows).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), _pack_text("text").alias("packed"))
    return rows.join(spans, rows["row.doc_id"] == spans["doc"], "left").select("row", _cut(F.col("packed"), F.col("spans"), whole_characters).alias("cut"))


def drop_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars``, if present, counted anew.

    Cuts shrink to whole characters, so that what is left is valid text. A
    NULL text stays NULL; every row stays, an emptied text as an empty one.
    """
    cut = cut_repeats(docs, length, whole_characters=True).select("row", F.col("cut.kept").cast("string").alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint").alias("n_chars")}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")) for c in docs.columns])
