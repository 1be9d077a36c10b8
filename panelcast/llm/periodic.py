"""Runs of words that repeat with a fixed period, such as looped lines and stuck generators.

A run of period p repeats each of its blocks of words p words later. Blocks of
length L = 1, 2, 4, ... are compared with the words that follow them at all
distances from 2L - 1 to 4L - 2 at once: the squared differences of word
numbers, summed over the block, are a convolution, computed by a number-theoretic
transform, and are zero where the block occurs again. Every run holds such a
block, whose distance is then extended to both sides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME, GENERATOR = 2_013_265_921, 31  # 15 * 2 ** 27 + 1 and a primitive root
_P = np.uint64(PRIME)
GROUP_WORDS = 1 << 17  # words of short documents that are handled together
_BASES = (1_318_699_107, 648_202_961)  # of the polynomial hashes by which distances are extended


@lru_cache(maxsize=64)
def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo the prime; n is a power of two."""
    powers = np.ones(1, np.uint64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), PRIME)) % _P])
    return powers


def _sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = a + b
    return np.minimum(total, total - _P)  # the difference wraps round where the sum is below the prime


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    shape, half = rows.shape, rows.shape[-1] // 2
    while half:
        pairs = rows.reshape(-1, 2, half)
        rows = np.empty_like(pairs)
        rows[:, 0] = _sum(pairs[:, 0], pairs[:, 1])
        rows[:, 1] = (pairs[:, 0] + (_P - pairs[:, 1])) * _powers(pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME), half) % _P
        half //= 2
    return rows.reshape(shape)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """Undo ``transform``."""
    shape, half = rows.shape, 1
    while half < shape[-1]:
        pairs = rows.reshape(-1, 2, half)
        turned = pairs[:, 1] * _powers(pow(GENERATOR, (1 - PRIME) // (2 * half), PRIME), half) % _P
        rows = np.empty_like(pairs)
        rows[:, 0] = _sum(pairs[:, 0], turned)
        rows[:, 1] = _sum(pairs[:, 0], _P - turned)
        half *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[-1], -1, PRIME)) % _P


def scales(least: int, n: int) -> dict[int, tuple[int, int]]:
    """Block lengths and the smallest and largest period to look for with each, in ``n`` words.

    A run of period p has at least max(least, 2p) words. It holds a whole
    aligned block, and that block again p words later, if the block has at most
    half of the remaining words.
    """
    found: dict[int, tuple[int, int]] = {}
    periods = [*range(1, min(least, n // 2 + 1))]
    periods += [p for k in range(n.bit_length()) for p in (2 * 2**k - 1, 4 * 2**k - 2, least, n // 2) if least <= p <= n // 2]
    for p in periods:
        block = 1 << ((max(least - p, p) + 1) // 2).bit_length() - 1
        low, high = found.get(block, (p, p))
        found[block] = min(low, p), max(high, p)
    return dict(sorted(found.items()))


def next_distance(codes: np.ndarray) -> np.ndarray:
    """How many words later each word comes again; the number of words if it doesn't."""
    order = np.argsort(codes, kind="stable")
    distance = np.full(len(codes), len(codes))
    again = codes[order][1:] == codes[order][:-1]
    distance[order[:-1][again]] = np.diff(order)[again]
    return distance


def block_matches(codes: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks from ``starts`` that occur again ``low`` to ``high`` words later: their starts and the distances.

    The sums are exact modulo a prime, so one in two thousand million other places is returned too.
    """
    width = high - low + block
    size = 1 << (width - 1).bit_length()
    padded = np.concatenate([codes, np.zeros(high + block, codes.dtype)]).astype(np.uint64)
    squares = np.concatenate([[0], np.cumsum(padded * padded % _P)]).astype(np.uint64)
    found = []
    for part in np.array_split(starts, 1 + len(starts) * size // (1 << 20)):
        blocks, windows = np.zeros((2, len(part), size), np.uint64)
        blocks[:, :block] = padded[part[:, None] + np.arange(block)[::-1]]
        windows[:, :width] = padded[part[:, None] + np.arange(low, low + width)]
        products = inverse_transform(transform(blocks) * transform(windows) % _P)[:, block - 1 : width]
        later = part[:, None] + np.arange(low, high + 1)
        both = (squares[part + block] - squares[part])[:, None] + squares[later + block] - squares[later]
        equal = both % _P == 2 * products % _P
        row, column = np.nonzero(equal & (later + block <= len(codes)))
        found.append((part[row], column + low))
    start, distance = (np.concatenate(c) for c in zip(*found))
    return start, distance


class _Hashes:
    """Tells whether two stretches of words are equal, by two polynomial hashes."""

    def __init__(self, codes: np.ndarray):
        size = 1 << len(codes).bit_length()
        self.powers = [_powers(base, size) for base in _BASES]
        terms = [(codes.astype(np.uint64) + np.uint64(1)) * p[: len(codes)] % _P for p in self.powers]
        self.sums = [np.concatenate([[0], np.cumsum(t)]).astype(np.uint64) for t in terms]

    def equal(self, start: np.ndarray, distance: np.ndarray, length: int) -> np.ndarray:
        same, later = np.ones(len(start), bool), start + distance
        for sums, powers in zip(self.sums, self.powers):
            here, there = (sums[start + length] - sums[start]) % _P, (sums[later + length] - sums[later]) % _P
            same &= here * powers[distance] % _P == there
        return same


def find_runs(codes: np.ndarray, least: int = 12) -> np.ndarray:
    """Start, end and smallest period of all maximal runs of at least max(least, 2 * period) equal-period words."""
    n = len(codes)
    runs = np.empty((0, 3), np.int64)
    if n < least:
        return runs
    gap, hashes = next_distance(codes), _Hashes(codes)
    for block, (low, high) in scales(least, n).items():
        whole = gap[: n // block * block].reshape(-1, block)
        starts = np.flatnonzero(whole.max(axis=1) <= high) * block  # others hold a word that doesn't come again in time
        if not len(starts):
            continue
        start, distance = block_matches(codes, starts, block, low, high)
        true = hashes.equal(start, distance, block)
        order = np.lexsort((start[true], distance[true]))
        start, distance = start[true][order], distance[true][order]
        if not len(start):
            continue
        # Neighbouring blocks that recur at the same distance belong together.
        new = np.append(True, (np.diff(distance) != 0) | (np.diff(start) != block))
        first, last, distance = start[new], start[np.append(new[1:], True)] + block, distance[new]
        # Within a run whose period is known and no longer than a block, distances are multiples of it.
        known = runs[runs[:, 2] <= min(block, low - 1)]
        if len(known):
            known = known[np.argsort(known[:, 0])]
            reach = np.append(0, np.maximum.accumulate(known[:, 1]))
            other = reach[np.searchsorted(known[:, 0], first, "right")] < last + distance
            first, last, distance = first[other], last[other], distance[other]
        step = block // 2
        while step:
            left, right = np.maximum(first - step, 0), np.minimum(last, n - distance - step)
            first = np.where((first >= step) & hashes.equal(left, distance, step), first - step, first)
            last = np.where((last == right) & hashes.equal(right, distance, step), last + step, last)
            step //= 2
        end = last + distance
        long = end - first >= np.maximum(least, 2 * distance)
        runs = np.concatenate([runs, np.stack([first, end, distance], axis=1)[long]])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]


def _groups(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    """Words of documents, in groups of about ``GROUP_WORDS``."""
    group, size = [], 0
    for text in texts:
        words = text.split()
        if group and size + len(words) > GROUP_WORDS:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def _collapse(group: list[list[bytes]], least: int) -> Iterator[dict]:
    """Runs of each document, and its words without what a run repeats."""
    numbers = defaultdict(count(len(group)).__next__)
    parts = []
    for i, words in enumerate(group):  # each document ends in a word of its own, so that no run crosses the end
        parts += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), [i]]
    runs = find_runs(np.concatenate(parts), least)
    offsets = np.cumsum([0, *(len(words) + 1 for words in group)])
    bounds = np.searchsorted(runs[:, 0], offsets)
    for words, offset, low, high in zip(group, offsets, bounds, bounds[1:]):
        own = [(s, e, p) for s, e, p in (runs[low:high] - [offset, offset, 0]).tolist()]
        kept = words
        if own:
            dropped = np.zeros(len(words), bool)
            for start, end, period in own:
                dropped[start + period : end] = True
            kept = [words[i] for i in np.flatnonzero(~dropped)]
        yield {"runs": [{"start": s, "length": e - s, "period": p} for s, e, p in own], "collapsed": b" ".join(kept).decode()}


def periodic_runs(text: Column | str, least: int = 12) -> Column:
    """Runs of words in a text, and the text without their repetitions.

    Words are separated by ASCII white space. A run is a stretch of at least
    ``least`` words and two periods that repeats with ``period``, the smallest
    possible, and that no neighbouring word extends. Returns a struct of
    ``runs`` (array of start, length and period, by start, end) and
    ``collapsed``: the words, joined by single spaces, without those that a run
    holds after its first period. A NULL or empty text has no runs and
    collapses to the empty text.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    kind = pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())])

    def of_batch(texts: pa.Array) -> pa.Array:
        whole = (t.as_py() or b"" for t in texts.cast(pa.binary()))
        rows = [row for group in _groups(whole) for row in _collapse(group, least)]
        return pa.array(rows, kind)

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")(text)
