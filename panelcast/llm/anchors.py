"""Content-chosen positions that equal byte strings share.

Every string of ``length`` bytes has one anchor: among its ``gram``-byte
substrings the one with the smallest hash, the leftmost of equals. The choice
depends on the string alone, so equal strings have their anchor at the same
offset, and comparing the surroundings of anchors with equal grams finds every
repeated string, although only about one position in 40 is an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

SLICE = 1 << 17  # positions handled at once; must fit the low bits of the ordering key

_random = np.random.default_rng(20_240_229)
_BYTE = _random.integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_ODD = _random.integers(0, 1 << 64, 64, np.uint64, endpoint=False) | np.uint64(1)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """64-bit hashes of all substrings of ``gram`` bytes, built from halves of doubling length."""
    by_length, size, total, done = _BYTE[data], 1, None, 0
    while True:
        if gram & size:
            part = by_length[done : len(data) - gram + done + 1]
            total = part if total is None else total[: len(part)] * _ODD[size.bit_length()] + part
            done += size
        if size * 2 > gram:
            break
        by_length = by_length[:-size] * _ODD[32 + size.bit_length()] + by_length[size:]
        size *= 2
    total = (total ^ (total >> np.uint64(32))) * _ODD[0]
    return total ^ (total >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _slices(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, int]]]:
    """Groups of (text, start, end) of about ``SLICE`` bytes; parts of a long text overlap by length - 1 bytes."""
    group, size = [], 0
    for i, text in enumerate(texts):
        start = 0
        while len(text) - start >= length:
            end = min(len(text), start + SLICE // 2)
            if size + end - start > SLICE and group:
                yield group
                group, size = [], 0
            group.append((i, start, end))
            size += end - start
            if end == len(text):
                break
            start = end - length + 1
    if group:
        yield group


def find_anchors(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all ``length``-byte strings of each text: text index, position and gram hash, each position once."""
    found = []
    for group in _slices(texts, length):
        sizes = np.array([end - start for _, start, end in group])
        data = np.frombuffer(b"".join(texts[i][start:end] for i, start, end in group), np.uint8)
        hashes = gram_hashes(data, gram)
        low = np.uint64(SLICE * 2 - 1)
        order = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        part = np.repeat(np.arange(len(group)), sizes)
        inside = part[: len(data) - length + 1] == part[length - 1 :]
        at = (sliding_minimum(order, length - gram + 1)[inside] & low).astype(np.int64)
        at = at[np.append(True, at[1:] != at[:-1])] if len(at) else at
        own = part[at]
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        index, start = np.array([(i, s) for i, s, _ in group]).T
        found.append((index[own], start[own] + at - first[own], hashes[at]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    text, at, gram_hash = (np.concatenate(x) for x in zip(*found))
    again = np.append(False, (text[1:] == text[:-1]) & (at[1:] <= np.maximum.accumulate(at)[:-1]))
    if again.any():  # where parts of a long text overlap
        _, once = np.unique(text << 32 | at, return_index=True)
        text, at, gram_hash = text[once], at[once], gram_hash[once]
    return text, at, gram_hash


def surroundings(texts: list[bytes], text: np.ndarray, at: np.ndarray, length: int, gram: int) -> np.ndarray:
    """64-bit hashes of the bytes that strings with their anchor at ``at`` can cover."""
    reach = length - gram
    hashes = np.empty(len(text), np.uint64)
    for low in range(0, len(text), SLICE):  # as Python numbers, all at once would take many times the memory of the texts
        own, place = text[low : low + SLICE], at[low : low + SLICE]
        spans = zip(own.tolist(), np.maximum(place - reach, 0).tolist(), (place + length).tolist(), np.minimum(place, reach).tolist())
        hashes[low : low + SLICE] = np.fromiter((xxh3_64_intdigest(texts[i][s:e], seed) for i, s, e, seed in spans), np.uint64, len(own))
    return hashes
