"""Near-duplicate documents by SimHash over word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.graph import components
from panelcast.llm.hamming import close_pairs
from panelcast.session import cut_lineage


def text_simhash(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the XXH64 values (seed 42) of a text's word shingles.

    A-Z are lower-cased and words are separated by ASCII white space. Repeated
    shingles vote again; a bit is set if more than half the shingles have it.
    A text with fewer words than a shingle is one shingle, one without words
    has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, grams), repeat(42)), np.uint64)
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 65_536):
        votes += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Column with the SimHash of a text column; NULL counts as the empty text."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([text_simhash(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "bigint")(text)


def _linked(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int, blocks: int) -> DataFrame:
    """Each row's ``id``, ``version`` (a hash of its text) and ``bits``, and ``first``, these three of its group's first row.

    Rows with equal fingerprints are one row until the last join.
    """
    version = F.xxhash64(text_col).alias("version")
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), version, simhash(text_col, shingle_words).alias("bits")))
    row = F.when(F.col("id").isNotNull(), F.struct("id", "bits", "version"))
    distinct = cut_lineage(prints.groupBy("bits").agg(F.min(row).alias("first")))
    linked = components(close_pairs(distinct.select("bits"), max_bits, blocks)).withColumnRenamed("node", "bits")
    roots = distinct.join(linked, "bits", "left").withColumn("root", F.coalesce("component", "bits"))
    firsts = roots.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(roots.select("bits", "root").join(firsts, "root").select("bits", "first"), "bits")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2, blocks: int = 8
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns one row per input row: the id, ``fingerprint`` (signed long) and
    ``component_id``, the smallest id reachable over links. Ids are longs;
    different texts that share an id are grouped each by its own links; a NULL
    id gets a row, whose component is NULL if no linked row has an id. Other
    columns of ``docs`` are ignored.

    Equal fingerprints are merged before any join, so a large group of copies
    is a single row; the rest follows the pigeonhole principle (``close_pairs``).
    """
    rows = _linked(docs, id_col, text_col, shingle_words, max_bits, blocks)
    return rows.select(F.col("id").alias(id_col), F.col("bits").alias("fingerprint"), F.col("first.id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, blocks: int = 8) -> DataFrame:
    """Documents without their near-duplicates: of each group the smallest ``doc_id`` stays, with all columns.

    Rows are judged by id and text, so different texts that share an id are
    kept or dropped each for itself. Of rows that agree in both one stays.
    Rows without an id stay as they are.
    """
    rows = _linked(docs, "doc_id", "text", shingle_words, max_bits, blocks)
    dropped = rows.where(F.struct("id", "bits", "version") != F.col("first")).where("id is not null").select("id", "version").distinct()
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    copy = F.row_number().over(Window.partitionBy("id", "version").orderBy("id"))
    rest = keyed.join(dropped, ["id", "version"], "left_anti").withColumn("copy", copy)
    return rest.where("copy = 1 or id is null").select("row.*")
