"""Readers for the panel's input tables, each with an explicit schema.

A reader fails if a required column is missing from the files, and reads
with the declared schema so that types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.bars import read_table

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


FORECASTS = _schema(
    ("forecast_id", L), ("model_name", S), ("symbol", S), ("ts", TS), ("horizon", I),
    ("predicted_return", D), ("submitted_at", TS),
)
NEWS = _schema(
    ("item_id", L), ("symbol", S), ("published_at", TS), ("received_at", TS), ("source", S),
    ("lang", S), ("headline", S), ("body", S),
)
INSTRUMENTS = _schema(
    ("symbol", S), ("display_name", S), ("asset_class", S), ("venue", S), ("currency", S),
    ("tick_size", D), ("lot_size", D), ("listed_at", TS), ("delisted_at", TS),
)
RUNS = _schema(
    ("run_id", S), ("model_name", S), ("params", T.MapType(S, S)), ("metrics", T.MapType(S, D)),
    ("tags", T.ArrayType(S)), ("notes", S), ("created_at", TS),
)
REGISTRY = _schema(
    ("model_id", S), ("model_name", S), ("version", S), ("metrics", T.MapType(S, D)),
    ("params", T.MapType(S, S)), ("created_at", TS), ("tags", T.ArrayType(S)), ("artifact_path", S),
)
FEATURE_DEFS = _schema(
    ("feature_name", S), ("feature_group", S), ("description", S), ("dependencies", T.ArrayType(S)),
    ("version", S), ("created_at", TS),
)
LEXICON = _schema(("term", S), ("kind", S), ("weight", D))


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/forecasts.parquet", FORECASTS)


def read_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/news_items.parquet", NEWS)


def read_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/instruments.parquet", INSTRUMENTS)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/experiment_runs.parquet", RUNS)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/registry_entries.parquet", REGISTRY)


def read_feature_defs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/feature_defs.parquet", FEATURE_DEFS)


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/lexicon_terms.parquet", LEXICON)


def nan_to_null(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)
