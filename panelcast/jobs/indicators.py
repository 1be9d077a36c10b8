"""Technical indicator jobs over the clean bars of every instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs.ingest import CLEAN_BARS_CTE as _CB
from panelcast.operators import technical as T
from panelcast.sources.bars import load_indexed_bars


def indicator_job(spark: SparkSession, data_dir: str, *indicators: str) -> DataFrame:
    return T.technical_features(load_indexed_bars(spark, data_dir), indicators)


def sma(spark, data_dir):
    """Simple moving averages of the close and the close's ratio to them."""
    return indicator_job(spark, data_dir, "sma")


def ema(spark, data_dir):
    """Exponential moving averages of the close, seeded with the first close."""
    return indicator_job(spark, data_dir, "ema")


def macd(spark, data_dir):
    """MACD line, signal line and histogram."""
    return indicator_job(spark, data_dir, "macd")


def adx(spark, data_dir):
    """Average directional index over 14 bars with simple means."""
    return indicator_job(spark, data_dir, "adx")


def ichimoku(spark, data_dir):
    """Ichimoku conversion and base lines."""
    return indicator_job(spark, data_dir, "ichimoku")


def rsi(spark, data_dir):
    """Relative strength index, exponentially smoothed from a zero seed."""
    return indicator_job(spark, data_dir, "rsi")


def stochastic(spark, data_dir):
    """Stochastic oscillator %K and %D."""
    return indicator_job(spark, data_dir, "stochastic")


def williams_r(spark, data_dir):
    """Williams %R."""
    return indicator_job(spark, data_dir, "williams_r")


def roc(spark, data_dir):
    """Rate of change in percent."""
    return indicator_job(spark, data_dir, "roc")


def cci(spark, data_dir):
    """Commodity channel index."""
    return indicator_job(spark, data_dir, "cci")


def mfi(spark, data_dir):
    """Money flow index."""
    return indicator_job(spark, data_dir, "mfi")


def bollinger(spark, data_dir):
    """Bollinger bands, width and position."""
    return indicator_job(spark, data_dir, "bollinger")


def atr(spark, data_dir):
    """Average true range and its ratio to the close."""
    return indicator_job(spark, data_dir, "atr")


def hist_volatility(spark, data_dir):
    """Annualised rolling volatility of one-bar returns."""
    return indicator_job(spark, data_dir, "hist_volatility")


def garman_klass(spark, data_dir):
    """Garman-Klass range volatility."""
    return indicator_job(spark, data_dir, "garman_klass")


def volume_sma(spark, data_dir):
    """Moving averages of volume and the volume's ratio to them."""
    return indicator_job(spark, data_dir, "volume_sma")


def obv(spark, data_dir):
    """On-balance volume and its 20-bar mean."""
    return indicator_job(spark, data_dir, "obv")


def vwap(spark, data_dir):
    """Rolling volume-weighted average price."""
    return indicator_job(spark, data_dir, "vwap")


def ad_line(spark, data_dir):
    """Accumulation-distribution line."""
    return indicator_job(spark, data_dir, "ad_line")


def returns(spark, data_dir):
    """Multi-bar simple returns and the one-bar log return."""
    return indicator_job(spark, data_dir, "returns")


def range_distance(spark, data_dir):
    """Distance of the close from rolling highs and lows."""
    return indicator_job(spark, data_dir, "range_distance")


def candle_shape(spark, data_dir):
    """Body and shadow sizes relative to the bar's range."""
    return indicator_job(spark, data_dir, "candle_shape")


def candle_direction(spark, data_dir):
    """Net count of up versus down bars over five bars."""
    return indicator_job(spark, data_dir, "candle_direction")


def gaps(spark, data_dir):
    """Gap-up and gap-down flags."""
    return indicator_job(spark, data_dir, "gaps")


def swing_counts(spark, data_dir):
    """Counts of higher highs and lower lows over five bars."""
    return indicator_job(spark, data_dir, "swing_counts")


def technical_all(spark, data_dir):
    """All 89 technical indicator columns in one job."""
    return indicator_job(spark, data_dir, *T.INDICATORS)


# DuckDB SQL stating the expected results of the simpler indicators (test oracles).

_W = "PARTITION BY symbol ORDER BY ts"


def _rows(p: int) -> str:
    return f"({_W} ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW)"


SMA_SQL = f"""WITH {_CB}, s AS (
  SELECT symbol, ts, close, row_number() OVER ({_W}) AS rn,
  {", ".join(f"avg(close) OVER {_rows(p)} AS a{p}" for p in T.PERIODS)}
  FROM clean_bars)
SELECT symbol, ts, {", ".join(f"CASE WHEN rn >= {p} THEN a{p} END AS sma_{p}, close / NULLIF(CASE WHEN rn >= {p} THEN a{p} END, 0) AS sma_ratio_{p}" for p in T.PERIODS)}
FROM s"""

RETURNS_SQL = f"""WITH {_CB}
SELECT symbol, ts,
  {", ".join(f"close / NULLIF(lag(close, {p}) OVER ({_W}), 0) - 1 AS return_{p}d" for p in (1, 2, 5, 10, 20))},
  CASE WHEN close / NULLIF(lag(close) OVER ({_W}), 0) > 0 THEN ln(close / NULLIF(lag(close) OVER ({_W}), 0)) END AS log_return_1d
FROM clean_bars"""

CANDLE_SHAPE_SQL = f"""WITH {_CB}
SELECT symbol, ts,
  abs(close - open) / (high - low + 1e-10) AS body_ratio,
  (high - greatest(open, close)) / (high - low + 1e-10) AS upper_shadow_ratio,
  (least(open, close) - low) / (high - low + 1e-10) AS lower_shadow_ratio
FROM clean_bars"""

GAPS_SQL = f"""WITH {_CB}
SELECT symbol, ts,
  CASE WHEN open > lag(close) OVER ({_W}) THEN 1.0 ELSE 0.0 END AS gap_up,
  CASE WHEN open < lag(close) OVER ({_W}) THEN 1.0 ELSE 0.0 END AS gap_down
FROM clean_bars"""

VWAP_SQL = f"""WITH {_CB}, s AS (
  SELECT symbol, ts, close, row_number() OVER ({_W}) AS rn,
    sum((high + low + close) / 3 * volume) OVER {_rows(20)} AS pv, sum(volume) OVER {_rows(20)} AS v
  FROM clean_bars)
SELECT symbol, ts, CASE WHEN rn >= 20 THEN pv / (v + 1e-10) END AS vwap_20,
  close / (CASE WHEN rn >= 20 THEN pv / (v + 1e-10) END + 1e-10) AS vwap_ratio_20
FROM s"""

AD_LINE_SQL = f"""WITH {_CB}
SELECT symbol, ts, sum(volume * ((close - low) - (high - close)) / (high - low + 1e-10)) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ad_line
FROM clean_bars"""

EMA_SQL = f"""WITH {_CB}, s AS (SELECT symbol, ts, close, list(close) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs FROM clean_bars)
SELECT symbol, ts, {", ".join(
    f"list_reduce(xs, lambda acc, x: (1 - {2.0 / (p + 1)!r}) * acc + {2.0 / (p + 1)!r} * x) AS ema_{p}, "
    f"close / NULLIF(list_reduce(xs, lambda acc, x: (1 - {2.0 / (p + 1)!r}) * acc + {2.0 / (p + 1)!r} * x), 0) AS ema_ratio_{p}"
    for p in T.PERIODS)}
FROM s"""
