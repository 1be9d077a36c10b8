"""Continuous bar ingestion with Structured Streaming.

Raw bar rows are read as a stream of files. A stateful operator remembers, for
each symbol and week, which bars have been seen: the first arrival of a key
is emitted once and every later row for it (late files, corrections, files
delivered twice) is ignored, so a written bar never changes. Each micro-batch
then parses the emitted rows; valid bars are appended to the clean table and
invalid first arrivals go to a quarantine table with the reason.

Exactly-once across restarts: offsets and operator state live in the
checkpoint folder, and every micro-batch writes into folders named by its
batch id with overwrite, so a batch replayed after a failure replaces its own
earlier partial output instead of adding to it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelcast.sources import bars as B

ARRIVAL = ["ingested_at", "file_name", "line_no"]
STATE_SCHEMA = T.StructType([T.StructField("seen", T.ArrayType(T.LongType()))])


def _first_arrivals(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """First rows of the times that a symbol's week doesn't have yet; the state holds those it has, in microseconds."""
    rows = pd.concat(list(pdfs), ignore_index=True)
    if rows.empty:
        return
    times = rows["ts"].astype("datetime64[us]").astype("int64")
    seen = np.array(state.get[0] if state.exists else [], dtype="int64")
    new = rows[~times.isin(seen)].sort_values(ARRIVAL, kind="mergesort").drop_duplicates("ts")
    if len(new):
        state.update((np.concatenate([seen, times[new.index]]).tolist(),))
        yield new[B.RAW_BAR_SCHEMA.fieldNames()]


def first_arrivals(stream: DataFrame) -> DataFrame:
    """The first row of every (symbol, ts) in stream order; later rows of a seen key are dropped.

    The keys of a symbol's week share one state, so that a call handles many bars.
    """
    norm = stream.select(B.normalize_symbol(F.col("symbol")).alias("symbol"), *[c for c in stream.columns if c != "symbol"])
    return norm.withColumn("week", F.date_trunc("week", "ts")).groupBy("symbol", "week").applyInPandasWithState(
        _first_arrivals, B.RAW_BAR_SCHEMA, STATE_SCHEMA, "Append", GroupStateTimeout.NoTimeout
    )


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = B.with_parsed_values(batch)
        valid = parsed.filter(F.col("reason").isNull()).select("symbol", "ts", *[F.col(f"_v_{c}").alias(c) for c in B.VALUE_COLUMNS])
        bad = parsed.filter(F.col("reason").isNotNull()).select("symbol", "ts", *B.VALUE_COLUMNS, *ARRIVAL, "reason")
        valid.write.mode("overwrite").parquet(os.path.join(out_dir, "clean_bars", f"batch={batch_id}"))
        bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"batch={batch_id}"))

    return write


def start(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingestion query from the files under ``source``; returns the StreamingQuery."""
    from panelcast.session import _hadoop_path

    reader = spark.readStream.schema(B.RAW_BAR_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    p, fs = _hadoop_path(spark, source)
    if fs.getFileStatus(p).isFile():
        # A single file: watch its folder for files of that name.
        reader = reader.option("pathGlobFilter", p.getName())
        source = p.getParent().toString()
    stream = reader.parquet(source)
    writer = first_arrivals(stream).writeStream.foreachBatch(_write_batch(out_dir)).option(
        "checkpointLocation", os.path.join(out_dir, "_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(
        "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double, batch int"
    ).parquet(os.path.join(out_dir, "clean_bars")).drop("batch")
