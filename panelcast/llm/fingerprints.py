"""SimHash fingerprints of documents, computed with DataFrame functions only.

Every term of a text votes with its hash: for each bit set its weight counts
for the bit, otherwise against it. Similar texts get fingerprints that differ
in few bits. Terms are pairs of neighbouring words, which unrelated texts
rarely share, weighted by how often they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.hamming import close_pairs
from panelcast.session import cut_lineage

_LANES = 0x0000000100000001  # two 32-bit counters in a long: bit j and bit j + 32 are counted together


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """64-bit fingerprint of each row's text as a long.

    ``keys`` are columns that identify a row and are returned beside
    ``fingerprint``. Equal texts have equal fingerprints; a text without words,
    like NULL, has fingerprint 0. Rows that agree in all keys count as one text.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text_col, F.lit(""))), r"\s+", " ")), " ")
    # Both uses of the array keep it in a column of its own instead of splitting the text for every word.
    split = texts.select(*keys, words.alias("_words"))
    following = F.transform("_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1)))
    terms = split.select(*keys, F.explode(F.slice(following, 1, F.greatest(F.size("_words") - 1, F.lit(1)))).alias("_term"))
    votes = [F.sum(F.shiftrightunsigned("_term", j).bitwiseAND(F.lit(_LANES))).alias(f"_votes{j}") for j in range(32)]
    counted = terms.groupBy(*keys).agg(F.count("*").alias("_terms"), *votes)
    bits = F.lit(0).cast("bigint")
    for j in range(32):
        low, high = F.col(f"_votes{j}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_votes{j}", 32)
        bits = bits.bitwiseOR(F.when(2 * low > F.col("_terms"), F.lit(1 << j)).otherwise(F.lit(0)).cast("bigint"))
        sign = (1 << (j + 32)) - (1 << 64 if j == 31 else 0)
        bits = bits.bitwiseOR(F.when(2 * high > F.col("_terms"), F.lit(sign)).otherwise(F.lit(0)).cast("bigint"))
    return counted.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal bits of two fingerprints."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def count_near(prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """How many rows have each fingerprint, and how many others lie within ``radius`` bits of it.

    ``prints`` has a long ``fingerprint``. Returns ``fingerprint``, ``n_equal``
    and ``n_near`` (rows with equal or near fingerprints, without the row
    itself). Equal fingerprints are counted first, so copies form no pairs.
    """
    groups = cut_lineage(prints.groupBy("fingerprint").agg(F.count("*").alias("n_equal")))
    pairs = close_pairs(groups.select(F.col("fingerprint").alias("bits")), radius, blocks)
    both = pairs.select(F.col("a").alias("fingerprint"), F.col("b").alias("other")).union(pairs.select("b", "a"))
    others = groups.select(F.col("fingerprint").alias("other"), F.col("n_equal").alias("n_other"))
    near = both.join(others, "other").groupBy("fingerprint").agg(F.sum("n_other").alias("n_others"))
    return groups.join(near, "fingerprint", "left").select(
        "fingerprint", "n_equal", (F.col("n_equal") - 1 + F.coalesce("n_others", F.lit(0))).alias("n_near")
    )
