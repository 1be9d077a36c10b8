"""Packing tokenised documents into fixed-length training sequences.

Harmonic packing: a piece of length n belongs to class k = capacity // n, and
every sequence of class k takes exactly k pieces, so no sequence needs to know
what others hold and workers fill theirs independently. Documents may be cut,
so most pieces are cut to exactly 1/k of the capacity and fill it completely.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from panelcast.llm.bpe import SPLIT_PATTERN
from panelcast.session import cut_lineage, stored

GROUP_PIECES = 1 << 18  # pieces of one class that a task numbers


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Callable[[str], np.ndarray]:
    """Function from a text to its ids by a ``tokenizers`` file, without special tokens.

    Plain byte-level BPE, where ids are merge ranks, runs on tiktoken, which
    gives the same ids several times faster.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    pre, vocab = spec.get("pre_tokenizer") or {}, spec["model"].get("vocab")
    plain = spec["model"]["type"] == "BPE" and not spec.get("normalizer") and pre.get("type") == "ByteLevel"
    if plain and pre.get("use_regex") and not pre.get("add_prefix_space"):
        special = {t["content"] for t in spec["added_tokens"]}
        codes = _byte_characters()
        ranks = {bytes(codes[c] for c in token): i for token, i in vocab.items() if token not in special}
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def _byte_characters() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for: printable bytes themselves, others from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in printable]
    codes = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    assert codes.keys() == set(ByteLevel.alphabet())
    return codes


def cut_lengths(n_tokens: int, capacity: int, shortest: int) -> list[int]:
    """Lengths into which a document is cut: whole sequences, then halves, quarters and so on, and a rest below ``shortest``."""
    lengths = [capacity] * (n_tokens // capacity)
    rest, size = n_tokens % capacity, capacity // 2
    while rest:
        if size < shortest:
            return [*lengths, rest]
        if rest >= size:
            lengths.append(size)
            rest -= size
        size //= 2
    return lengths


def tokenised_pieces(text: Column | str, tokenizer_path: str, end_id: int, capacity: int = 2048, shortest: int = 64) -> Column:
    """Array of pieces of each text's ids, followed by ``end_id``: start, length, all the text's tokens, and ids.

    ``ids`` holds little-endian unsigned 32-bit numbers. NULL counts as the empty text.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        tokenise = load_tokenizer(tokenizer_path)
        ids = [np.append(tokenise(t.as_py() or ""), end_id).astype("<u4") for t in texts]
        cuts = [cut_lengths(len(i), capacity, shortest) for i in ids]
        length = np.array([n for c in cuts for n in c], np.int32)
        ends = np.cumsum(length, dtype=np.int64)
        counts, sizes = np.array([len(c) for c in cuts], int), np.array([len(i) for i in ids], np.int64)
        start = ends - length - np.repeat(np.cumsum(sizes) - sizes, counts)
        data = pa.py_buffer(np.concatenate([np.empty(0, "<u4"), *ids]))
        offsets = pa.py_buffer(np.append(0, 4 * ends).astype(np.int32))
        parts = pa.Array.from_buffers(pa.binary(), len(length), [None, offsets, data])
        pieces = pa.StructArray.from_arrays([start, length, np.repeat(sizes, counts), parts], ["start", "length", "doc_tokens", "ids"])
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pieces)

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "array<struct<start:bigint,length:int,doc_tokens:bigint,ids:binary>>")(text)


def pack_pieces(pieces: DataFrame, key: str = "doc_id", capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has the columns ``key``, ``start`` and ``length`` (1 to
    ``capacity``) and any others, such as the ids; those are joined to the
    places at the end, so that sorting moves only short rows. Each class is dealt into groups of about
    ``group_pieces`` by a hash; a group fills its sequences on its own. What
    does not fill a sequence, less than one for each group, is packed together
    for up to 16 groups of every class: by falling size, each piece in a slot
    of the next power of two, which never straddles two sequences.
    """
    columns = pieces.columns
    whole = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    pieces = whole.select("_piece", key, "start", "length")
    share = F.pmod(F.xxhash64(key, "start"), F.lit(1 << 30))
    classes = pieces.groupBy(F.floor(F.lit(capacity) / F.col("length")).cast("bigint").alias("_class")).agg(
        F.ceil(F.count("*") / group_pieces).cast("bigint").alias("_groups")
    )
    # At most one row for each class, of which there are no more than 2 * sqrt(capacity).
    dealt = pieces.withColumn("_class", F.floor(F.lit(capacity) / F.col("length")).cast("bigint")).join(F.broadcast(classes), "_class")
    dealt = dealt.withColumn("_group", F.pmod(share, F.col("_groups")))
    group = Window.partitionBy("_class", "_group")
    place = F.row_number().over(group.orderBy(key, "start")) - 1
    numbered = dealt.withColumn("_place", place).withColumn("_size", F.count("*").over(group))
    numbered = numbered.withColumn("_bin", F.floor(F.col("_place") / F.col("_class")).cast("bigint"))
    full = (F.col("_bin") + 1) * F.col("_class") <= F.col("_size")
    numbered = cut_lineage(numbered.withColumn("_full", full))

    def offsets(df: DataFrame, *order: str) -> DataFrame:
        before = Window.partitionBy("_class", "_group", "_bin").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        sequence = F.shiftleft("_class", 50) + F.shiftleft("_group", 30) + F.col("_bin")
        offset = F.coalesce(F.sum("length").over(before), F.lit(0)).cast("bigint")
        return df.select("_piece", sequence.alias("sequence_id"), offset.alias("offset"))

    rest = numbered.where("not _full").withColumn("_class", F.lit(0).cast("bigint"))
    rest = rest.withColumn("_slot", F.pow(2, F.ceil(F.log2("length"))).cast("bigint"))
    rest = rest.withColumn("_group", F.floor(F.col("_group") / 16).cast("bigint"))
    by_size = Window.partitionBy("_group").orderBy(F.desc("_slot"), key, "start").rowsBetween(Window.unboundedPreceding, -1)
    rest = rest.withColumn("_bin", F.floor(F.coalesce(F.sum("_slot").over(by_size), F.lit(0)) / capacity).cast("bigint"))
    places = offsets(numbered.where("_full"), "_place").union(offsets(rest, "_slot", key, "start"))
    return whole.join(places, "_piece").select(*columns, "sequence_id", "offset")
