"""Tree of the openings that conversations share.

A node is a sequence of first turns; its members are the conversations that
begin with it. Conversations are sorted and split into shards by a few of them,
the splitters. Conversations on both sides of a splitter can only share an
opening that the splitter has too. So the tree of the splitters, the skeleton,
is sent to all workers: each finishes every other node on its own and returns
what it knows of the skeleton's nodes, which is then added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import shuffle_partitions, stored

TURN = 16  # bytes of a path for each turn: 12 of a digest, 4 for its number of words
SAMPLED = 50  # conversations looked at for each splitter

_KINDS = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
_PART = {"path": "binary", "n": "bigint", "first": "bigint", "own": "binary", "children": "bigint", "leaves": "bigint", "saved": "bigint"}
_NODE = dict.fromkeys(["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"], "bigint")
_NODE |= {"own": "binary", "parent_path": "binary", "path": "binary"}
_SCANNED = ", ".join(f"{n} {k}" for n, k in _NODE.items()) + f", part struct<{', '.join(f'{n}:{k}' for n, k in _PART.items())}>"
_ARROW = pa.schema([*((n, _KINDS[k]) for n, k in _NODE.items()), ("part", pa.struct([(n, _KINDS[k]) for n, k in _PART.items()]))])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row ``(conv_id, path)`` for each conversation: a digest of each turn and its number of words, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0")
    digest = F.unhex(F.concat(F.substring(F.md5(F.concat(F.md5(role), text)), 1, 2 * (TURN - 4)), words))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("digest")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    path = F.aggregate(F.array_sort(F.collect_list("turn")), F.lit(b""), lambda done, t: F.concat(done, t["digest"]))
    return rows.groupBy("conv_id").agg(path.alias("path"))


def _common(a: bytes, b: bytes) -> int:
    """Bytes of the turns that two paths share."""
    n = 0
    while n < min(len(a), len(b)) and a[n : n + TURN] == b[n : n + TURN]:
        n += TURN
    return n


def find_splitters(paths: DataFrame, parts: int) -> list[bytes]:
    """Paths that split all distinct ones into about ``parts`` ranges, each cut after the turn that sets it apart."""
    every = max(1, paths.count() // (parts * SAMPLED))
    sample = paths.where(F.pmod(F.xxhash64("path"), F.lit(every)) == 0).select("path").repartitionByRange(parts, "path")
    firsts = sorted(bytes(r[0]) for r in sample.groupBy(F.spark_partition_id()).agg(F.min("path")).select("min(path)").collect())
    return sorted({b[: _common(a, b) + TURN] for a, b in zip(firsts, firsts[1:])})


@dataclass
class _Open:
    """A node whose members are being read. Its path is kept only if it may be needed."""

    path: bytes | None
    n: int = 0
    first: int | None = None
    own: bytes | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    rows: list[tuple] = field(default_factory=list)

    def add(self, n: int, first: int | None, own: bytes | None, children: int, leaves: int, saved: int) -> None:
        self.n += n
        self.first = min((i for i in (self.first, first) if i is not None), default=None)
        self.own = self.own or own
        self.children += children
        self.leaves += leaves
        self.saved += saved


def scan(parts: Iterator[tuple], skeleton: set[bytes] | None = None) -> Iterator[tuple]:
    """Nodes of the tree over ``parts``, which are sorted by path, by a scan with a stack of open nodes.

    A part is (path, n, first, own, children, leaves, saved): the number of
    members known to end at or below the path, the smallest of them, the digest
    of the path if one ends there, and children, leaves and savings below. For
    nodes of the skeleton such parts are returned, for others whole rows; their
    parent is given by its path if it is in the skeleton. Without a skeleton
    rows have their own path.
    """
    stack: list[_Open] = []
    last, deepest = b"", max(map(len, skeleton)) if skeleton else None

    def close() -> Iterator[tuple]:
        depth, node = len(stack) - 1, stack.pop()
        if skeleton and node.path in skeleton:
            part = node.path, node.n, node.first, node.own, node.children, node.leaves, node.saved
            yield *[None] * len(_NODE), dict(zip(_PART, part))
            return
        for row in node.rows:
            yield *row[:2], node.first, *row[2:]
        leaves = node.leaves or 1
        saved = node.saved + (node.n - 1) * int.from_bytes(last[depth * TURN - 4 : depth * TURN])
        counts = node.n, node.children, leaves, saved, node.own
        parent = stack[-1] if stack else None
        if parent:
            parent.add(node.n, node.first, None, 1, leaves, saved)
        if skeleton and parent.path in skeleton:
            yield node.first, depth, None, *counts, parent.path, None, None
        elif parent:
            parent.rows.append((node.first, depth, *counts, None, None if skeleton else node.path, None))
        else:
            yield node.first, depth, None, *counts, None, node.path, None

    for path, *known in parts:
        shared = _common(last, path) // TURN + 1
        while len(stack) > shared:
            yield from close()
        for end in range(len(stack) * TURN, len(path) + 1, TURN):
            stack.append(_Open(path[:end] if deepest is None or end <= deepest else None))
        last = path
        stack[-1].add(*known)
    while stack:
        yield from close()


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    group = []
    for row in rows:
        group.append(row)
        if len(group) == 10_000:
            yield _batch(group)
            group = []
    if group:
        yield _batch(group)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One string of ids for each stretch of rows with the same key."""
    for batch in batches:
        own, conv = (c.to_pylist() for c in batch.columns)
        cuts = [0, *(i for i in range(1, len(own)) if own[i] != own[i - 1]), len(own)]
        rows = [(own[a], conv[a], ",".join(map(str, conv[a:b]))) for a, b in zip(cuts, cuts[1:]) if b > a]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["own", "start", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's strings, joined by commas, one after the other."""
    current, digest = None, None
    for batch in batches:
        done = []
        for own, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if own == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = own, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["own", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["own", "ends_sha256"])


def _ends(paths: DataFrame, parts: int) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations with each path, which is given by its digest.

    Ids are sorted in ranges that split crowded paths. Where such a path is
    hashed, only long strings meet, not single ids.
    """
    members = paths.select(F.unhex(F.md5("path")).alias("own"), "conv_id")
    ranges = members.repartitionByRange(parts, "own", "conv_id").sortWithinPartitions("own", "conv_id")
    strings = ranges.mapInArrow(_joined_ids, "own binary, start bigint, ids string")
    return strings.repartition(parts, "own").sortWithinPartitions("own", "start").mapInArrow(_hashed_ids, "own binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """All distinct openings of conversations, as nodes of a tree.

    ``turns`` has long ``conv_id`` and ``turn``, and ``role`` and ``text``;
    ``conversations`` may name further ones by ``conv_id`` that have no turns.
    Turns are ordered by ``turn``, NULL first; equal numbers are ordered by a
    digest of role and text. A NULL role or text is the empty one. Rows without
    a ``conv_id`` are ignored, as are other columns. Without conversations
    there are no nodes.

    Returns for each node ``conv_id``, its smallest member, ``depth``, its
    number of turns, ``parent_conv_id``, the same of the node without the last
    turn, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (words
    that need not be stored or computed again in its subtree), and
    ``ends_sha256``, of the ids of conversations that end there.

    A conversation is held as 16 bytes a turn. Equal ones are counted before
    they are sorted, so any number of copies is one row.
    """
    parts = parts or shuffle_partitions(turns.sparkSession)
    paths = stored(conversation_paths(turns, conversations), "paths")
    distinct = stored(paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("first")), "distinct-paths")
    splitters = find_splitters(distinct, parts)
    skeleton = {b""} | {s[:end] for s in splitters for end in range(TURN, len(s) + 1, TURN)}
    sent = turns.sparkSession.sparkContext.broadcast((splitters, skeleton))

    def shard_of(paths: pa.Array) -> pa.Array:
        return pa.array([bisect_right(sent.value[0], p) for p in paths.to_pylist()], pa.int32())

    shard_of.__annotations__ = {"paths": pa.Array, "return": pa.Array}
    zero = F.lit(0).cast("bigint")
    counted = distinct.select("path", "n", "first", F.unhex(F.md5("path")).alias("own"), *(zero.alias(c) for c in ("children", "leaves", "saved")))
    shards = counted.repartition(len(splitters) + 1, F.arrow_udf(shard_of, "int")("path")).sortWithinPartitions("path")
    scanned = stored(shards.mapInArrow(lambda b: _batches(scan(_rows(b), sent.value[1])), _SCANNED), "nodes")

    sums = [f(c).alias(c) for c, f in zip(list(_PART)[1:], (F.sum, F.min, F.max, F.sum, F.sum, F.sum))]
    known = scanned.where("part is not null").select("part.*").groupBy("path").agg(*sums)
    # One task gets the skeleton's nodes, which every worker has held before.
    top = stored(known.repartition(1).sortWithinPartitions("path").mapInArrow(lambda b: _batches(scan(_rows(b))), _SCANNED), "skeleton")
    parents = top.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("top_id"))
    lower = scanned.where("part is null").join(F.broadcast(parents), "parent_path", "left")
    nodes = lower.withColumn("parent_conv_id", F.coalesce("top_id", "parent_conv_id")).select(top.columns).union(top)

    # Nodes where nothing ends get keys of their own, which match nothing, so that they don't meet in one task.
    key = F.coalesce("own", F.concat_ws("-", "conv_id", "depth").cast("binary"))
    ended = nodes.withColumn("own", key).join(_ends(paths, parts), "own", "left")
    return ended.select(*list(_NODE)[:7], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
