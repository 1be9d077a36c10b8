"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept. The result of each is written as Parquet and read again as the
next one's ``docs``, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import jobs, repeats, simhash
from panelcast.session import work_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labels table."""
    return jobs.good_documents(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def cut_repeated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document, or the same one, already holds."""
    return repeats.drop_repeats(docs, length=100)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048: each row holds the ids of one piece and its place."""
    return jobs.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality", keep_good), ("near-duplicates", keep_distinct), ("repeated passages", cut_repeated), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = work_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{i + 1}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
