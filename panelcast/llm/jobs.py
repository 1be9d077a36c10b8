"""Corpus jobs over the tables of a data folder.

Each function takes ``(spark, data_dir)``, applies one operation to a whole
table and returns digests of its results, one row per document, page, vector
or conversation, so that whole runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import best_fit, bpe, licenses, packing, quality, repeats, simhash, vectors
from panelcast.llm.notices import NOTICES


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by SimHash: three-word shingles, linked at two differing bits or fewer."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_text_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after passages of 100 bytes or more that the corpus already holds are cut."""
    cuts = repeats.cut_repeats(_table(spark, data_dir, "documents"), length=100)
    kept = F.coalesce("cut.kept", F.lit("").cast("binary"))
    removed = F.coalesce("cut.removed", F.array().cast("array<struct<start:int,end:int>>"))
    n_removed = F.aggregate(removed, F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return cuts.select(
        F.col("row.doc_id").alias("doc_id"),
        (F.octet_length(kept) + n_removed).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size(removed).cast("bigint").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the multilingual byte-level BPE and decode the ids again."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = _table(spark, data_dir, "documents").select("doc_id", bpe.encode("text", ranks).alias("ids"))
    return ids.select("doc_id", "ids", bpe.decode("ids", ranks).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens: one row for each piece, with a checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(_table(spark, data_dir, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The ids of each piece of each document, as little-endian unsigned 32-bit numbers, and where they go."""
    pieces = docs.select("doc_id", F.explode(packing.tokenised_pieces("text", tokenizer, end_id=1)).alias("piece"))
    packed = packing.pack_pieces(pieces.select("doc_id", "piece.*"), capacity=2048)
    return packed.withColumn("length", F.col("length").cast("bigint"))


def fewest_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents uncut, where they fit, into as few sequences of 2,048 tokens as possible."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = best_fit.pack_best_fit(_table(spark, data_dir, "documents"), tokenizer, end_id=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, from its text and its source's record, and whether it is kept."""
    docs = _table(spark, data_dir, "documents")
    scored = score_quality(docs, _table(spark, data_dir, "labels"))
    return scored.select(
        "row.doc_id", "host", "path", "evidence", "site_share", "probability", (F.col("probability") >= 0.5).alias("kept")
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents whose source is the host and whose language is the path, as in the sites' addresses."""
    model = quality.fit_classifier(docs, labels)
    return quality.score(docs, model, F.col("source"), F.col("lang"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which licence's notice, in full or nearly so."""
    return licenses.find_notices(_table(spark, data_dir, "documents"), NOTICES)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of equal label at a cosine of 0.93 or more and keep the first of each component."""
    linked = vectors.link_vectors(_table(spark, data_dir, "embeddings"), least=0.93)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that are more likely good than not, with all their columns."""
    return score_quality(docs, labels).where("probability >= 0.5").select("row.*")
