"""Pairs of 64-bit fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_masks(radius: int, blocks: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of ``blocks - radius`` blocks.

    Two fingerprints with at most ``radius`` differing bits agree on at least
    one such choice, because the differing bits touch at most ``radius`` blocks.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """All pairs of fingerprints within ``radius`` differing bits, each once.

    ``prints`` has one row for each distinct long ``bits``. Returns ``(a, b)``
    with a < b as signed longs. Each mask gives a table keyed by the masked
    fingerprint; pairs that meet in a table are verified by their distance.
    A key fixes all but ``radius`` blocks, so at most 2 ** (64 / blocks *
    radius) distinct fingerprints can ever meet under one key.
    """
    keys = F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in block_masks(radius, blocks)])
    tables = prints.where("bits is not null").select("bits", F.posexplode(keys).alias("block_table", "block_key"))
    left = tables.withColumnRenamed("bits", "a")
    right = tables.withColumnRenamed("bits", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    return (
        left.join(right, ["block_table", "block_key"])
        .where(near)
        .select("a", "b")
        .distinct()
    )
