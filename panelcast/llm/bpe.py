"""Byte-level BPE encoding and decoding.

A batch of texts is split into words, and the batch's new distinct words form
one token sequence. An inverted index maps each possible merge to the places
where it applies; merges are taken in rank order, each touching only the
neighbours of its places. Every distinct word is thus encoded once, however
often it occurs.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before merging: contractions, letters, digits, other symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 400_000  # encoded words a Python worker remembers between batches
WORDS_AT_ONCE = 200_000  # words that one merge replay takes


class MergeTable:
    """Token ids of a rank file, where a token's id is also the rank of the merge that makes it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.sizes = np.array([len(self.tokens.get(i, b"")) for i in range(max(self.tokens) + 1)], np.int32)
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.text = np.frombuffer(b"".join(self.tokens[i] for i in sorted(self.tokens)), np.uint8)
        self.merges: dict[int, int] = {}
        self.words: dict[str, int] = defaultdict()
        self.encoded: list[bytes] = []

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token made of each pair of neighbours, or -1."""
        pairs, place = np.unique(np.where((left < 0) | (right < 0), -1, left << 32 | right), return_inverse=True)
        if len(self.merges) > KNOWN_WORDS:
            self.merges.clear()
        made = []
        for pair in pairs.tolist():
            if pair not in self.merges:
                whole = b"" if pair < 0 else self.tokens[pair >> 32] + self.tokens[pair & 0xFFFFFFFF]
                self.merges[pair] = self.ranks.get(whole, -1)
            made.append(self.merges[pair])
        return np.array(made, np.int64)[place]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as 32-bit integers, replaying the merges over all words at once."""
        if not words:
            return []
        ends = np.cumsum([len(w) + 1 for w in words])
        ids = self.bytes[np.frombuffer(b"\0".join([*words, b""]), np.uint8)]
        ids[ends - 1] = -1
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        following = np.append(self.merged(ids[:-1], ids[1:]), -1)  # what each place makes with its right neighbour
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        due: list[int] = []

        def index(made: np.ndarray, at: np.ndarray) -> None:
            order = np.argsort(made, kind="stable")
            order = order[np.searchsorted(made[order], 0) :]
            if not len(order):
                return
            made, at = made[order], at[order]
            cuts = [0, *(np.flatnonzero(made[1:] != made[:-1]) + 1).tolist(), len(made)]
            for token, start, end in zip(made[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if token not in places:
                    heapq.heappush(due, token)
                places[token].append(at[start:end])

        index(following, np.arange(len(ids)))
        while due:
            token = heapq.heappop(due)
            found = places.pop(token)
            at = np.sort(np.concatenate(found)) if len(found) > 1 else np.sort(found[0])
            at = at[following[at] == token]  # else a neighbour has been merged since
            if len(at) > 1:
                at = at[np.append(True, at[1:] != at[:-1])]
                chain = np.append(False, after[at[:-1]] == at[1:])
                if chain.any():  # of overlapping places every other one, from the left
                    number = np.arange(len(at))
                    at = at[(number - np.maximum.accumulate(np.where(chain, 0, number))) % 2 == 0]
            elif not len(at):
                continue
            made_left, made_right, touching = self._neighbours(token, at, ids, before, after)
            if ((made_left >= 0) & (made_left < token) | (made_right >= 0) & (made_right < token)).any():
                # A merge of lower rank becomes possible and comes first: only the first place of each word is merged now.
                first = np.diff(word[at], prepend=-1) > 0
                if not first.all():
                    places[token].append(at[~first])
                    heapq.heappush(due, token)
                    at = at[first]
                    made_left, made_right, touching = self._neighbours(token, at, ids, before, after)
            right = after[at]
            ids[at], ids[right], following[right] = token, -2, -1
            after[at] = after[right]
            before[after[right]] = at
            last = np.append(~touching[1:], True)
            following[before[at]], following[at[last]] = made_left, made_right[last]
            index(np.append(made_left, made_right[last]), np.append(before[at], at[last]))
        kept = ids >= 0
        size = np.cumsum(np.bincount(word[kept], minlength=len(words))) * 4
        data = ids[kept].astype(np.int32).tobytes()
        return [data[start:end] for start, end in zip([0, *size[:-1].tolist()], size.tolist())]

    def _neighbours(self, token, at, ids, before, after) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What ``token``, made at the places ``at``, can form with its left and right neighbour; whether it touches the place before."""
        beyond = after[after[at]]
        touching = np.append(False, beyond[:-1] == at[1:])
        new = np.full(len(at), token)
        left = np.where(touching, token, ids[before[at]])
        made = self.merged(np.append(left, new), np.append(new, ids[beyond]))
        return made[: len(at)], made[len(at) :], touching

    def decode_ids(self, ids: np.ndarray) -> bytes:
        """Bytes that token ids stand for."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.sizes) or not self.sizes[ids].all()):
            raise ValueError("unknown token id")
        size = self.sizes[ids]
        ends = np.cumsum(size)
        return self.text[np.repeat(self.starts[ids] - ends + size, size) + np.arange(size.sum(), dtype=np.int32)].tobytes()

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.words) > KNOWN_WORDS or sum(map(len, self.encoded)) > 32 * KNOWN_WORDS:
            self.words.clear()
            self.encoded.clear()
        self.words.default_factory = count(len(self.encoded)).__next__
        split, number = _splitter().findall, self.words.__getitem__
        numbers = [np.fromiter(map(number, split(text)), np.int32) for text in texts]
        new = islice(self.words, len(self.encoded), None)
        while part := [word.encode() for word in islice(new, WORDS_AT_ONCE)]:
            self.encoded += self.encode_words(part)
        return [np.frombuffer(b"".join(map(self.encoded.__getitem__, n.tolist())), np.int32) for n in numbers]


@lru_cache(maxsize=1)
def _splitter() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


@lru_cache(maxsize=4)
def load_ranks(path: str) -> MergeTable:
    """Read a rank file: on each line a base64 token and its rank."""
    with open(path, "rb") as lines:
        return MergeTable({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode(text: Column | str, ranks_path: str) -> Column:
    """Column of token ids (array of int) of a text column; NULL counts as the empty text.

    ``ranks_path`` must be readable by every Python worker.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        encoded = load_ranks(ranks_path).encode_texts([t or "" for t in texts.to_pylist()])
        offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *encoded])))

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "array<int>")(text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """Column of the bytes that token ids stand for; NULL gives NULL, an unknown id raises an error."""

    def of_batch(rows: pa.Array) -> pa.Array:
        decoded = load_ranks(ranks_path).decode_ids
        return pa.array([decoded(r.values.to_numpy()) if r.is_valid else None for r in rows], pa.binary())

    of_batch.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "binary")(ids)
