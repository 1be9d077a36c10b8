"""Raw vendor bar rows to clean bars.

Vendor files are parsed into rows of text values with their source file, line
and load time. Cleaning keeps, for every (symbol, time), the first row in
arrival order ``(ingested_at, file_name, line_no)``, then requires all five
bar values to be valid decimal numbers. A first arrival with an invalid value
removes that bar entirely: later corrections do not replace it.

``numbered_bars`` finds first arrivals, positions and labels in one sort, so the
whole cleaning costs one shuffle of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.numeric import div, parse_decimals, strip
from panelcast.plans import layout as L
from panelcast.session import materialized, stored

VALUE_COLUMNS = ("open", "high", "low", "close", "volume")

RAW_BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

REQUIRED = ("symbol", "ts", *VALUE_COLUMNS)
ARRIVAL = ("ingested_at", "file_name", "line_no")


def read_table(spark: SparkSession, path: str, schema: T.StructType, required=None) -> DataFrame:
    """Read Parquet with an explicit schema; fail if a required column is absent from the files."""
    present = set(spark.read.parquet(path).schema.fieldNames())
    need = [c for c in (required or schema.fieldNames()) if c not in present]
    if need:
        raise ValueError(f"{path}: missing required column(s) {need}")
    return spark.read.schema(schema).parquet(path)


def read_price_bars(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, RAW_BAR_SCHEMA, REQUIRED + ARRIVAL)


def normalize_symbol(c) -> F.Column:
    return F.upper(strip(c))


def _normalized(raw: DataFrame) -> DataFrame:
    return raw.select(normalize_symbol(F.col("symbol")).alias("symbol"), *[c for c in raw.columns if c != "symbol"])


def _first_arrival(raw: DataFrame) -> DataFrame:
    """One row per (symbol, ts): the first by arrival order. Exact repeats are equal, so any copy does."""
    payload = F.struct(*[F.col(c) for c in (*VALUE_COLUMNS, *ARRIVAL)])
    arrival = F.struct(*[F.col(c) for c in ARRIVAL])
    kept = raw.groupBy("symbol", "ts").agg(F.min_by(payload, arrival).alias("_row"))
    return kept.select("symbol", "ts", *[F.col(f"_row.{c}").alias(c) for c in (*VALUE_COLUMNS, *ARRIVAL)])


def dedup_bars(raw: DataFrame) -> DataFrame:
    """First-arrived raw row per (symbol, ts), values still text."""
    out = _first_arrival(_normalized(raw))
    return out.select("symbol", "ts", *VALUE_COLUMNS, "file_name", "line_no", "ingested_at")


def with_parsed_values(df: DataFrame) -> DataFrame:
    """Add parsed doubles ``_v_<col>`` and ``reason`` (NULL when every value is valid)."""
    values = [F.col("_values")[i] for i in range(len(VALUE_COLUMNS))]
    bad = F.concat_ws(",", *[F.when(v.isNull(), F.lit(c)) for v, c in zip(values, VALUE_COLUMNS)])
    reason = F.when(F.exists("_values", lambda v: v.isNull()), F.concat(F.lit("invalid "), bad))
    parsed = df.withColumn("_values", parse_decimals(VALUE_COLUMNS))
    return parsed.select(*df.columns, *[v.alias(f"_v_{c}") for v, c in zip(values, VALUE_COLUMNS)], reason.alias("reason"))


def _valid_bars(first: DataFrame) -> DataFrame:
    parsed = with_parsed_values(first)
    return parsed.filter(F.col("reason").isNull()).select(
        "symbol", "ts", *[F.col(f"_v_{c}").alias(c) for c in VALUE_COLUMNS]
    )


def clean_bars(raw: DataFrame) -> DataFrame:
    """Clean bars: one validated numeric bar per (symbol, ts)."""
    return _valid_bars(_first_arrival(_normalized(raw)))


def clean_bar_counts(raw: DataFrame) -> DataFrame:
    """Per symbol: deduplicated rows, rows kept and rows dropped for an invalid value."""
    parsed = with_parsed_values(_first_arrival(_normalized(raw)))
    return parsed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_in"),
        F.count_if(F.col("reason").isNull()).alias("n_kept"),
    ).withColumn("n_dropped", F.col("n_in") - F.col("n_kept"))


def sorted_out(raw: DataFrame) -> DataFrame:
    """First arrivals with their values as numbers, or, where one is invalid, with ``reason`` and the row as it came.

    Rows without a symbol or a time, and broken lines (text in a column
    ``broken_line``, if there is one), are no bars: each of them is returned with its reason.
    """
    if "broken_line" not in raw.columns:
        raw = raw.withColumn("broken_line", F.lit(None).cast("string"))
    fault = F.when(F.col("broken_line").isNotNull(), "broken line").when(F.col("symbol").isNull(), "no symbol").when(F.col("ts").isNull(), "no time")
    given = F.struct(*VALUE_COLUMNS, *ARRIVAL, "broken_line").alias("given")
    numbers = [F.lit(None).cast("double").alias(c) for c in VALUE_COLUMNS]
    faulty = raw.withColumn("reason", fault).where("reason is not null").select("symbol", "ts", *numbers, "reason", given)
    parsed = with_parsed_values(_first_arrival(_normalized(raw.where(fault.isNull())))).withColumn("broken_line", F.lit(None).cast("string"))
    dropped = F.col("reason").isNotNull()
    values = [F.when(~dropped, F.col(f"_v_{c}")).alias(c) for c in VALUE_COLUMNS]
    return parsed.select("symbol", "ts", *values, "reason", F.when(dropped, given).alias("given")).unionByName(faulty)


PART = "part"


def _long_series_cuts(raw: DataFrame, part_rows: int) -> DataFrame:
    """symbol and ``_starts``: the days on which the parts of a series begin that has more than ``part_rows`` rows.

    Only long series are listed, so there are fewer starts than rows / part_rows * 2.
    """
    sizes = raw.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > part_rows)
    long = L.join_on(raw.select("symbol", F.to_date("ts").alias("_day")), F.broadcast(sizes), ["symbol"])
    days = long.groupBy("symbol", "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("symbol").orderBy("_day")) - F.col("_n")
    parts = days.select("symbol", "_day", F.floor(before / part_rows).alias("_k")).groupBy("symbol", "_k").agg(F.min("_day").alias("_day"))
    return parts.groupBy("symbol").agg(F.collect_list("_day").alias("_starts"))


def numbered_bars(raw: DataFrame) -> DataFrame:
    """Clean bars with positions and next-bar labels within their ``part`` of the series, in one shuffle of the raw rows.

    A series is whole (``part`` is NULL) unless it has more rows than a block
    (``panelcast.series.blockRows``); then it is cut between days. In each part
    ``idx`` counts the bars from 0 and ``label_idx`` those with a ``label``, the
    next bar's close over this close, minus 1. ``joined_parts`` puts parts together.
    """
    norm = _normalized(raw).where("ts is not null")
    cuts = _long_series_cuts(norm.select("symbol", "ts"), L.block_rows_default(raw))
    part = F.size(F.filter("_starts", lambda d: d <= F.to_date("ts")))
    spread = L.join_on(norm, F.broadcast(cuts), ["symbol"], "left").withColumn(PART, F.when(F.col("_starts").isNotNull(), part)).drop("_starts")
    spread = spread.repartition("symbol", PART)

    # One sort serves all windows: the first arrival of each time is the row after another time.
    arrivals = Window.partitionBy("symbol", PART).orderBy("ts", *ARRIVAL)
    first = spread.withColumn("_earlier", F.lag("ts").over(arrivals)).where("_earlier is null or _earlier <> ts")
    valid = with_parsed_values(first.select("symbol", PART, "ts", *VALUE_COLUMNS)).where("reason is null")
    valid = valid.select("symbol", PART, "ts", *[F.col(f"_v_{c}").alias(c) for c in VALUE_COLUMNS])
    w = Window.partitionBy("symbol", PART).orderBy("ts")
    rows = valid.select("*", (F.row_number().over(w) - 1).cast("long").alias(L.IDX), F.lead("close").over(w).alias("_next"))
    rows = rows.withColumn("label", div(F.col("_next"), F.col("close")) - 1).drop("_next")
    labelled = F.count("label").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1
    return rows.withColumn("label_idx", F.when(F.col("label").isNotNull(), labelled))


def part_carries(rows: DataFrame) -> DataFrame:
    """What each part of a long series takes over from the others: one row per part, none for whole series."""
    parts = rows.where(f"{PART} is not null").groupBy("symbol", PART).agg(
        F.count(F.lit(1)).alias("_n"), F.count("label").alias("_labels"),
        F.min_by("close", L.IDX).alias("_first"), F.max_by("close", L.IDX).alias("_last"),
    )
    w = Window.partitionBy("symbol").orderBy(PART)
    parts = parts.withColumn("_end_label", div(F.lead("_first").over(w), F.col("_last")) - 1)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    known = F.col("_labels") + F.col("_end_label").isNotNull().cast("long")
    return parts.select(
        "symbol", PART, (F.col("_n") - 1).alias("_end"), "_end_label", "_labels",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_bars_before"),
        F.coalesce(F.sum(known).over(earlier), F.lit(0)).alias("_labels_before"),
    )


def joined_parts(rows: DataFrame, carries: DataFrame) -> DataFrame:
    """Rows of ``numbered_bars`` with positions and labels in the whole series."""
    found = L.join_on(rows, F.broadcast(carries), ["symbol", PART], "left")
    at_end = F.col(L.IDX) == F.col("_end")
    before = lambda c: F.coalesce(F.col(c), F.lit(0))
    end_idx = F.when(F.col("_end_label").isNotNull(), F.col("_labels"))
    return found.select(
        "symbol", "ts", *VALUE_COLUMNS,
        (F.col(L.IDX) + before("_bars_before")).alias(L.IDX),
        F.when(at_end, F.col("_end_label")).otherwise(F.col("label")).alias("label"),
        (F.when(at_end, end_idx).otherwise(F.col("label_idx")) + before("_labels_before")).alias("label_idx"),
    )


def indexed_bars(raw: DataFrame) -> DataFrame:
    """Clean bars with ``idx``, the bar's 0-based position within its symbol. The rows are stored once on the way."""
    rows = stored(numbered_bars(raw), "numbered_bars")
    return joined_parts(rows, part_carries(rows)).select("symbol", "ts", *VALUE_COLUMNS, L.IDX)


def load_indexed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with positions and next-bar labels, from the stored clean bar table of ``data_dir``.

    The table is derived once per input (see ``session.materialized``) and
    read back by every job, so feature, model and backtest jobs do not repeat
    the cleaning. Columns: symbol, ts, the five values, ``idx``, ``label`` (next
    bar's close over this close, minus 1) and ``label_idx``, the row's position
    among the instrument's rows that have a label. What the parts of long series
    take over from each other is a small table of its own, joined when bars are read.
    """
    src = f"{data_dir}/price_bars.parquet"
    rows = materialized(spark, "clean_bars", src, lambda: numbered_bars(read_price_bars(spark, src)), version="3")
    carries = materialized(spark, "clean_bar_parts", src, lambda: part_carries(rows).coalesce(1), version="3")
    return joined_parts(rows, carries)


def load_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_indexed_bars(spark, data_dir).select("symbol", "ts", *VALUE_COLUMNS)
