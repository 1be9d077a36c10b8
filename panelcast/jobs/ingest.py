"""Bar ingestion jobs: raw vendor rows to the clean bar table."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from panelcast.session import work_path
from panelcast.sources import bars as B
from panelcast.sources.csv_files import read_bar_files

log = logging.getLogger(__name__)


def dedup_bars(spark, data_dir):
    """First-arrived raw row per instrument and bar time, values still text."""
    return B.dedup_bars(B.read_price_bars(spark, f"{data_dir}/price_bars.parquet"))


def clean_bars(spark, data_dir):
    """Per instrument: deduplicated rows, rows kept and rows dropped for an invalid value."""
    return B.clean_bar_counts(B.read_price_bars(spark, f"{data_dir}/price_bars.parquet")).select(
        "symbol", "n_in", "n_kept", "n_dropped"
    )


def _ingest(spark, raw: DataFrame, out_dir: str | None) -> DataFrame:
    """Write clean bars, dropped rows and their number in one pass over the raw rows; return the clean bars."""
    out_dir = out_dir or work_path(spark, "ingest_bars")
    path, seen = os.path.join(out_dir, "bars"), Observation()
    rows = B.sorted_out(raw).sortWithinPartitions("symbol", "ts").withColumn("dropped", F.col("reason").isNotNull())
    counts = [F.count(F.lit(1)).alias("n_in"), F.count_if("dropped").alias("n_dropped")]
    rows.observe(seen, *counts).write.partitionBy("dropped").parquet(path)
    n_in, n_dropped = (int(seen.get[c]) for c in ("n_in", "n_dropped"))
    spark.createDataFrame([(n_in, n_dropped)], "n_in bigint, n_dropped bigint").write.parquet(os.path.join(out_dir, "report"))
    log.info("%s: dropped %d of %d rows", path, n_dropped, n_in)
    return spark.read.schema(rows.schema).parquet(path).where("not dropped").select("symbol", "ts", *B.VALUE_COLUMNS)


def ingest_bars(spark, data_dir, out_dir: str | None = None):
    """Clean, validated bars of the raw bar table.

    Writes to ``out_dir``, by default a fresh folder under the checkpoint
    folder: ``bars/dropped=false`` holds the clean bars, sorted by instrument,
    ``bars/dropped=true`` the rows that are no valid bar, as they came and
    with the reason, and ``report`` the number of rows and of dropped ones.
    """
    return _ingest(spark, B.read_price_bars(spark, f"{data_dir}/price_bars.parquet"), out_dir)


def ingest_csv(spark, folder, out_dir: str | None = None):
    """Clean, validated bars of a folder of vendor CSV files; see ``csv_files.read_bar_files`` and ``ingest_bars``."""
    return _ingest(spark, read_bar_files(spark, folder), out_dir)


# DuckDB SQL stating the expected results, used as a test oracle over the same tables.
_NUM = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _parse_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


FIRST_ARRIVALS_CTE = """first_arrivals AS (
  SELECT symbol, ts, open, high, low, close, volume, file_name, line_no, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at, file_name, line_no) AS rn
    FROM (SELECT upper(trim(symbol)) AS symbol, ts, open, high, low, close, volume, file_name, line_no, ingested_at FROM price_bars)
  ) WHERE rn = 1
)"""

PARSED_CTE = f"""parsed AS (
  SELECT symbol, ts, {_parse_sql('open')} AS open, {_parse_sql('high')} AS high, {_parse_sql('low')} AS low,
         {_parse_sql('close')} AS close, {_parse_sql('volume')} AS volume
  FROM first_arrivals
)"""

CLEAN_BARS_CTE = f"""{FIRST_ARRIVALS_CTE},
{PARSED_CTE},
clean_bars AS (
  SELECT * FROM parsed
  WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
)"""

DEDUP_BARS_SQL = f"WITH {FIRST_ARRIVALS_CTE} SELECT * FROM first_arrivals"

CLEAN_BAR_COUNTS_SQL = f"""WITH {FIRST_ARRIVALS_CTE}, {PARSED_CTE}
SELECT symbol, count(*)::BIGINT AS n_in,
       count(*) FILTER (WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume))::BIGINT AS n_kept,
       (count(*) - count(*) FILTER (WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)))::BIGINT AS n_dropped
FROM parsed GROUP BY symbol"""

CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean_bars"
