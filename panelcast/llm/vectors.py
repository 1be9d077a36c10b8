"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; it holds every vector whose projection on it exceeds a
threshold. Vectors with a small angle between them share some filter with high
probability, others hardly ever, so only vectors of one filter are compared.
Directions form a product code: each is a pair of code words, one for either
half of the space, so that a vector's filters are listed from two short tables
instead of by trying all directions. Several rotations of the space, each with
a code of its own, keep a vector from falling between the directions.

The more vectors share a label, the more and the narrower filters they get, so
the comparisons of a vector don't grow with the table. How many codes that takes
is found by trial with random pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.graph import components
from panelcast.session import cut_lineage, shuffle_partitions

EACH = 3  # filters of a code that hold a vector, on average
RECALL = 0.998  # share of pairs at the bound that meet in some filter
TRIALS = 500  # random pairs at the bound that are tried with each of TRIED codes
TRIED = 4
LEAST_DIMENSIONS = 8  # shorter vectors get zeros appended, which leaves their cosines as they are
BLOCK = 2048  # vectors of a filter that are compared with one another at once


def code_words(vectors: int) -> int:
    """Code words for each half, a power of two. Their square, the filters of a code, grows with the vectors, so a filter's share doesn't."""
    return 2 ** max(4, math.ceil(math.log2(max(vectors, 1)) / 2 - 1))


@lru_cache(maxsize=256)
def _code(dimensions: int, words: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Projections of the space on the code words of both halves; the same in every task."""
    random = np.random.default_rng([dimensions, words, number])
    rotation = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
    halves = np.split(rotation, [dimensions // 2], axis=1)
    drawn = [random.standard_normal((h.shape[1], words)) for h in halves]
    return tuple((h @ (w / np.linalg.norm(w, axis=0))).astype(np.float32) for h, w in zip(halves, drawn))


@lru_cache(maxsize=64)
def _threshold(dimensions: int, words: int) -> float:
    """Sum of both projections that a random unit vector exceeds for ``EACH`` directions of a code."""
    x = np.linspace(1, -1, 200_001)
    share = np.cumsum((1 - x * x) ** ((dimensions - 3) / 2))
    return math.sqrt(2) * float(x[np.searchsorted(share / share[-1], EACH / words**2)])


def _listed(x: np.ndarray, words: int, numbers: range) -> tuple[np.ndarray, np.ndarray]:
    """Places of unit vectors and the filters that hold them, sorted, each pair once."""
    d, step = x.shape[1], max(1, 2**21 // words)
    least, owners, filters = _threshold(d, words), [np.empty(0, int)], [np.empty(0, int)]
    for number in numbers:
        first, second = _code(d, words, number)
        for start in range(0, len(x), step):
            part = x[start : start + step].astype(np.float32)
            a, b = part @ first, part @ second
            # Only a code word that exceeds the threshold with the best of the other half is tried with all of them.
            i, u = np.nonzero(a >= least - b.max(axis=1, keepdims=True))
            k, v = np.nonzero(b[i] >= (least - a[i, u])[:, None])
            owners.append(start + i[k])
            filters.append(((number * words + u[k]) * words + v) % 2**31)
    both = np.unique(np.concatenate(owners) * 2**31 + np.concatenate(filters))
    return both >> 31, both & (2**31 - 1)


@lru_cache(maxsize=64)
def codes_needed(dimensions: int, words: int, least: float) -> int:
    """Codes by which ``RECALL`` of the pairs at cosine ``least`` share a filter, judged by random pairs."""
    random = np.random.default_rng([dimensions, words])
    x, side = (_unit(random.standard_normal((TRIALS, dimensions))) for _ in range(2))
    side = _unit(side - (side * x).sum(axis=1, keepdims=True) * x)
    y, met = least * x + math.sqrt(max(0.0, 1 - least**2)) * side, 0
    for number in range(TRIED):
        (i, f), (j, g) = (_listed(v, words, range(number, number + 1)) for v in (x, y))
        met += len(np.unique(np.intersect1d(i * 2**31 + f, j * 2**31 + g) >> 31))
    missed = 1 - max(met, 1) / (TRIALS * TRIED)
    return 1 if missed == 0 else math.ceil(math.log(1 - RECALL) / math.log(missed))


def exceeding_filters(vectors: np.ndarray, words: int, least: float) -> list[np.ndarray]:
    """Sorted numbers of the filters that hold each of the given vectors, which share a length."""
    x = _unit(np.pad(vectors, ((0, 0), (0, max(0, LEAST_DIMENSIONS - vectors.shape[1])))))
    owner, number = _listed(x, words, range(codes_needed(x.shape[1], words, least)))
    return np.split(number.astype(np.int32), np.searchsorted(owner, np.arange(1, len(x))))


def _filters(embedding: Column | str, label_rows: Column | str, least: float) -> Column:
    def of_batch(rows: pa.Array, counts: pa.Array) -> pa.Array:
        vectors = [np.asarray(r.values.to_numpy(zero_copy_only=False), float) for r in rows]
        plans, found = np.array([(len(v), code_words(n)) for v, n in zip(vectors, counts.to_pylist())]).reshape(-1, 2), [None] * len(vectors)
        for d, words in np.unique(plans, axis=0):
            own = np.flatnonzero((plans == (d, words)).all(axis=1))
            for i, filters in zip(own, exceeding_filters(np.stack([vectors[i] for i in own]), int(words), least)):
                found[i] = filters
        return pa.array(found, pa.list_(pa.int32()))

    of_batch.__annotations__ = {"rows": pa.Array, "counts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "array<int>")(embedding, label_rows)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node that each of n nodes reaches over the links a - b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link(least: float):
    """Links within each group of vectors that share a filter; rows arrive sorted by group."""

    def of_group(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, copies, own, high, low = (rows.column(c).to_numpy() for c in ("id", "copies", "block", "high", "low"))
        here = rows.column("filter")[0].as_py()
        x = _unit(rows.column("embedding").combine_chunks().flatten().to_numpy().astype(float).reshape(len(rows), -1))
        lists = rows.column("filters").combine_chunks()
        owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        number = lists.flatten().to_numpy()
        earlier, column = np.unique(number[number < here], return_inverse=True)
        shared = np.zeros((len(ids), len(earlier)), np.float32)
        shared[owner[number < here], column] = 1
        # Vectors of one block, or of two blocks with each other.
        left = np.flatnonzero(own == high[0])
        right = left if high[0] == low[0] else np.flatnonzero(own == low[0])
        near = (x[left] @ x[right].T >= least) & (shared[left] @ shared[right].T == 0)  # else a lower filter has the pair
        if left is right:
            near = np.triu(near, 1)
        a, b = np.nonzero(near)
        a, b = left[a], right[b]
        if not len(a):
            return
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        order = np.argsort(ids)
        place = np.empty_like(order)
        place[order] = np.arange(len(ids))
        root = ids[order[_roots(len(ids), place[a], place[b])[place]]]
        seen = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[seen]), pa.array(links[seen].astype(np.int64)), pa.array(root[seen])], ["id", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            key = np.stack([rows.column(c).to_numpy() for c in ("group", "high", "low")])
            cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist()]
            for start, end in zip(cuts, cuts[1:]):
                if end - start > 1:
                    yield from of_group(rows[start:end])
            rest = rows[cuts[-1] :]
        if rest is not None and len(rest) > 1:
            yield from of_group(rest)

    return run


def link_vectors(vectors: DataFrame, least: float = 0.93, block: int = BLOCK) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more.

    ``vectors`` has a long ``vec_id``, an ``embedding`` (array of numbers) and
    a ``label``. Returns one row per row: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable). Rows whose
    label or vector is NULL, or whose vector is empty, zero or holds a NULL or
    non-finite number, link with nothing. No pair below the bound is linked;
    of pairs at the bound about 1 in 500 are missed, of closer ones fewer.

    Equal vectors are merged first. The vectors of a crowded filter are dealt
    into blocks, and each pair of blocks is compared by a task of its own.
    """
    usable = F.col("embedding").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))  # NaN is greater than infinity
    some = F.exists("embedding", lambda v: v != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable & finite & some, F.lit(False)).alias("usable"))
    merged = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    sizes = rows.where("usable").groupBy("label", F.size("embedding").alias("size")).agg(F.count("*").alias("label_rows"))
    merged = merged.withColumn("size", F.size("embedding")).join(sizes, ["label", "size"])
    listed = cut_lineage(merged.withColumn("filters", _filters("embedding", "label_rows", least)).drop("size", "label_rows"))
    group = F.xxhash64("label", F.size("embedding"), "filter")
    placed = listed.select("*", F.explode("filters").alias("filter")).withColumn("group", group)
    crowds = placed.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.greatest(b, "block").alias("high"), F.least(b, "block").alias("low")))
    spread = placed.join(crowds, "group").withColumn("block", own).withColumn("pair", F.explode(pairs))
    columns = ["group", "pair.high", "pair.low", "block", "filter", "id", "copies", "embedding", "filters"]
    grouped = spread.select(*columns).repartition(shuffle_partitions(vectors.sparkSession), "group", "high", "low")
    found = cut_lineage(grouped.sortWithinPartitions("group", "high", "low").mapInArrow(_link(least), "id bigint, links bigint, root bigint"))

    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = listed.select("label", "embedding", "id", "copies").join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
    result = result.select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    known = rows.where("usable").join(result, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return known.union(rows.where("not usable").select("vec_id", F.lit(0).cast("bigint"), "vec_id"))
