"""Vendor CSV files of bars as raw rows."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import path_exists
from panelcast.sources.bars import ARRIVAL, RAW_BAR_SCHEMA, VALUE_COLUMNS

TIME_COLUMNS = ("time", "date")
BROKEN = "broken_line"


def _headers(spark: SparkSession, folder: str) -> list[tuple[list[str], list[str]]]:
    """Column names and paths of the files under ``folder``, files with the same first line together."""
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select("value", "_metadata.file_path", "_metadata.file_block_start")
    # The first rows of a file are read in order by one task.
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("header"))
    found = first.groupBy("header").agg(F.collect_list("file_path").alias("paths")).collect()
    return [([c.strip().lower() for c in next(csv.reader([r["header"].lstrip("﻿")]))], r["paths"]) for r in found]


def read_bar_files(spark: SparkSession, folder: str, multiline: bool = True) -> DataFrame:
    """Raw bar rows of all CSV files under ``folder``, as text, and ``broken_line`` for lines that are no CSV row.

    Columns are found by the names in each file's first line, whatever their
    case and order. The time is in ``time`` or else in ``date``. Files need
    ``symbol``, a time and the five values; without ``file_name``, ``line_no``
    and ``ingested_at`` these follow from the file's path, the row's order in it and the
    time of its last change. Quoted text may hold commas, quotes and line
    ends; if it has no line ends, ``multiline=False`` lets several tasks share a file.

    Raises ``FileNotFoundError`` for a missing folder and ``ValueError`` if a
    file lacks a column.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(folder)
    rows = None
    for names, paths in _headers(spark, folder):
        time = next((c for c in TIME_COLUMNS if c in names), None)
        missing = [c for c in ("symbol", *VALUE_COLUMNS) if c not in names] + ([] if time else [" or ".join(TIME_COLUMNS)])
        if missing:
            raise ValueError(f"{paths[0]}: missing required column(s) {missing}")
        schema = ", ".join(f"`{c}` string" for c in [*names, BROKEN])
        options = {"header": True, "multiLine": multiline, "escape": '"', "columnNameOfCorruptRecord": BROKEN, "enforceSchema": True}
        given = spark.read.schema(schema).options(**options).csv(paths)
        origin = {
            "file_name": F.col("_metadata.file_path"),
            "line_no": F.monotonically_increasing_id(),
            "ingested_at": F.col("_metadata.file_modification_time"),
        }
        value = lambda c: F.col(f"`{c}`") if c in names else origin[c]
        own = given.select(
            "symbol", F.col(time).try_cast("timestamp_ntz").alias("ts"), *VALUE_COLUMNS,
            *[value(c).try_cast(RAW_BAR_SCHEMA[c].dataType).alias(c) for c in ARRIVAL], BROKEN,
        )
        rows = own if rows is None else rows.union(own)
    if rows is None:
        return spark.createDataFrame([], RAW_BAR_SCHEMA).withColumn(BROKEN, F.lit(None).cast("string"))
    return rows
