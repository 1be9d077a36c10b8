"""Profiling, hypothesis-test and resampling jobs over clean bars, returns and forecast errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.jobs.forecasting import forecast_inputs
from panelcast.jobs.ingest import CLEAN_BARS_CTE as _CB
from panelcast.operators import forecasts as FC
from panelcast.operators import inference as INF
from panelcast.operators import prepare as P
from panelcast.operators import profile as PR
from panelcast.operators import technical as TA
from panelcast.plans import layout as L
from panelcast.sources.bars import load_indexed_bars

MODEL_A = "gbr_depth6"
MODEL_B = "ridge_a1"


def _returns(spark, data_dir) -> DataFrame:
    return P.bar_returns(load_indexed_bars(spark, data_dir))


def _dense_returns(spark, data_dir) -> DataFrame:
    """Non-NULL one-bar returns renumbered densely, with the previous non-NULL value."""
    r = _returns(spark, data_dir).filter(F.col("r").isNotNull()).drop(L.IDX)
    return FC.with_previous(r.select("symbol", "ts", "r"), ["symbol"], ["r"])


def describe_bars(spark, data_dir):
    """Summary statistics of each bar column per instrument, with its time span."""
    return PR.describe(load_indexed_bars(spark, data_dir))


def return_profile(spark, data_dir):
    """Distribution profile of each instrument's one-bar returns."""
    return PR.return_profile(_returns(spark, data_dir))


def autocorrelation(spark, data_dir):
    """Whole-series autocorrelation of one-bar returns at lags 1, 5, 10 and 20."""
    return PR.autocorrelation(_returns(spark, data_dir))


def volume_profile(spark, data_dir):
    """Volume level, spread and its link to absolute returns per instrument."""
    return PR.volume_profile(_returns(spark, data_dir))


def null_profile(spark, data_dir):
    """Share of missing values per technical feature and instrument."""
    feats = TA.technical_features(load_indexed_bars(spark, data_dir))
    return PR.null_profile(feats, TA.technical_columns())


def return_histogram(spark, data_dir):
    """100-bin density histogram of each instrument's one-bar returns."""
    return PR.histogram(_returns(spark, data_dir), ["symbol"], "r")


def rolling_sharpe(spark, data_dir):
    """Rolling 60-bar annualised Sharpe ratio of one-bar returns."""
    return PR.rolling_performance(_returns(spark, data_dir)).select("symbol", "ts", "rolling_sharpe")


def rolling_performance(spark, data_dir):
    """Rolling 60-bar Sharpe, annualised volatility and annualised mean return."""
    return PR.rolling_performance(_returns(spark, data_dir)).select("symbol", "ts", "rolling_sharpe", "rolling_volatility", "rolling_return")


def monthly_returns(spark, data_dir):
    """Compounded monthly returns laid out as year by month per instrument."""
    return PR.monthly_returns(_returns(spark, data_dir))


def resampled_equity(spark, data_dir):
    """Bootstrap equity paths from each instrument's observed returns, summarised per step."""
    return PR.resampled_equity(_returns(spark, data_dir))


def bootstrap_ci(spark, data_dir):
    """Bootstrap 95% interval for the mean one-bar return per instrument."""
    return PR.bootstrap_mean_ci(_returns(spark, data_dir))


def _model_pairs(spark, data_dir) -> DataFrame:
    rows = FC.realised(*forecast_inputs(spark, data_dir))
    a = rows.filter(F.col("model_name") == MODEL_A).select("symbol", "ts", "y", F.col("p").alias("pa"))
    b = rows.filter(F.col("model_name") == MODEL_B).select("symbol", "ts", F.col("p").alias("pb"))
    return a.join(b, ["symbol", "ts"])


def paired_t_test(spark, data_dir):
    """Whether model A's absolute forecast errors are smaller than model B's, per instrument."""
    p = _model_pairs(spark, data_dir)
    p = p.select("symbol", F.abs(F.col("y") - F.col("pa")).alias("a"), F.abs(F.col("y") - F.col("pb")).alias("b"))
    return INF.paired_t_test(p, ["symbol"], "a", "b", "less")


def diebold_mariano(spark, data_dir):
    """Diebold-Mariano test of equal squared forecast error between two models, per instrument."""
    p = _model_pairs(spark, data_dir)
    p = p.select("symbol", "ts", (F.col("y") - F.col("pa")).alias("ea"), (F.col("y") - F.col("pb")).alias("eb"))
    return INF.diebold_mariano(p, ["symbol"], "ea", "eb")


def sharpe_test(spark, data_dir):
    """Whether each instrument's annualised Sharpe ratio differs from zero."""
    return INF.sharpe_test(_dense_returns(spark, data_dir), ["symbol"], "r")


def jarque_bera(spark, data_dir):
    """Jarque-Bera normality test of one-bar returns."""
    return INF.jarque_bera(_returns(spark, data_dir).filter(F.col("r").isNotNull()), ["symbol"], "r")


def adf_test(spark, data_dir):
    """Augmented Dickey-Fuller test of each instrument's closes, lag by AIC."""
    bars = load_indexed_bars(spark, data_dir)
    return INF.adf_test(bars.select("symbol", L.IDX, "close"), ["symbol"], "close")


def test_battery(spark, data_dir):
    """Normality, stationarity and Sharpe tests of each instrument's returns, stacked."""
    dense = _dense_returns(spark, data_dir)
    jb = INF.jarque_bera(dense, ["symbol"], "r").select("symbol", F.lit("jarque_bera").alias("test_name"), "statistic", "p_value", "significant")
    adf = INF.adf_test(dense.select("symbol", L.IDX, "r"), ["symbol"], "r").select("symbol", F.lit("adf").alias("test_name"), "statistic", "p_value", "significant")
    sh = INF.sharpe_test(dense, ["symbol"], "r").select("symbol", F.lit("sharpe").alias("test_name"), "statistic", "p_value", "significant")
    return jb.unionByName(adf).unionByName(sh).withColumn("alpha", F.lit(INF.ALPHA))


def residual_qq(spark, data_dir):
    """Ordered forecast residuals against normal quantiles with a fitted line, per model and instrument."""
    rows = FC.realised(*forecast_inputs(spark, data_dir))
    res = rows.select("model_name", "symbol", (F.col("y") - F.col("p")).alias("residual"))
    return PR.qq_points(res, ["model_name", "symbol"])


def exploratory_report(spark, data_dir):
    """One profile row per instrument: bar span and prices, return shape, lag-1 autocorrelation, volume link and stationarity."""
    bars = load_indexed_bars(spark, data_dir)
    span = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg("close").alias("close_mean"), F.stddev_samp("close").alias("close_std"),
    )
    prof = PR.return_profile(_returns(spark, data_dir)).select(
        "symbol", F.col("mean").alias("return_mean"), F.col("std").alias("return_std"), F.col("skewness").alias("return_skew"),
        F.col("kurtosis").alias("return_kurt"), F.col("q05").alias("return_q05"),
    )
    ac = PR.autocorrelation(_returns(spark, data_dir), lags=(1,)).select("symbol", F.col("autocorr").alias("autocorr_lag1"))
    vol = PR.volume_profile(_returns(spark, data_dir)).select("symbol", "mean_volume", "corr_volume_abs_return")
    adf = INF.adf_test(bars.select("symbol", L.IDX, "close"), ["symbol"], "close").select(
        "symbol", F.col("statistic").alias("adf_statistic"), F.col("p_value").alias("adf_p_value")
    )
    return span.join(prof, "symbol", "left").join(ac, "symbol", "left").join(vol, "symbol", "left").join(adf, "symbol", "left")


# DuckDB SQL stating the expected results (test oracles).


_R = f"""{_CB}, rets AS (
  SELECT symbol, ts, volume, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r FROM clean_bars)"""

MONTHLY_RETURNS_SQL = f"""WITH {_R}, m AS (
  SELECT symbol, year(ts) AS y, month(ts) AS mo, product(1 + r) - 1 AS ret FROM rets WHERE r IS NOT NULL GROUP BY 1, 2, 3)
SELECT symbol, y::INT AS year, {", ".join(f"max(CASE WHEN mo = {k} THEN ret END) AS m{k:02d}" for k in range(1, 13))}
FROM m GROUP BY symbol, y"""

DESCRIBE_BARS_SQL = f"""WITH {_CB}, span AS (SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts FROM clean_bars GROUP BY symbol),
long AS (UNPIVOT clean_bars ON open, high, low, close, volume INTO NAME "column" VALUE v)
SELECT symbol, "column", count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max,
  any_value(first_ts) AS first_ts, any_value(last_ts) AS last_ts
FROM long JOIN span USING (symbol) GROUP BY symbol, 2"""

RETURN_PROFILE_SQL = f"""WITH {_R}
SELECT symbol, count(r)::BIGINT AS n, avg(r) AS mean, stddev_samp(r) AS std,
  CASE WHEN count(r) < 3 THEN NULL WHEN max(r) = min(r) THEN 0.0 ELSE skewness(r) END AS skewness,
  CASE WHEN count(r) < 4 THEN NULL WHEN max(r) = min(r) THEN 0.0 ELSE kurtosis(r) END AS kurtosis,
  min(r) AS min, max(r) AS max, quantile_cont(r, 0.05) AS q05
FROM rets WHERE r IS NOT NULL GROUP BY symbol"""

ROLLING_PERFORMANCE_SQL = f"""WITH {_R}, w AS (
  SELECT symbol, ts,
    count(r) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS c,
    avg(r - 0.02 / 252) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS mz,
    stddev_samp(r - 0.02 / 252) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS sz,
    stddev_samp(r) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS sr,
    avg(r) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS mr
  FROM rets)
SELECT symbol, ts, CASE WHEN c = 60 THEN sqrt(252) * mz / (sz + 1e-10) END AS rolling_sharpe,
  CASE WHEN c = 60 THEN sr * sqrt(252) END AS rolling_volatility, CASE WHEN c = 60 THEN mr * 252 END AS rolling_return
FROM w"""

ROLLING_SHARPE_SQL = f"SELECT symbol, ts, rolling_sharpe FROM ({ROLLING_PERFORMANCE_SQL})"

AUTOCORRELATION_SQL = f"""WITH {_R}, l AS (
  SELECT symbol, r, {", ".join(f"lag(r, {k}) OVER (PARTITION BY symbol ORDER BY ts) AS l{k}" for k in (1, 5, 10, 20))} FROM rets)
{" UNION ALL ".join(f'''SELECT symbol, {k}::INT AS lag, count(*) FILTER (WHERE r IS NOT NULL AND l{k} IS NOT NULL)::BIGINT AS n_pairs,
  CASE WHEN count(*) FILTER (WHERE r IS NOT NULL AND l{k} IS NOT NULL) >= 2
       AND stddev_samp(r) FILTER (WHERE l{k} IS NOT NULL) > 0 AND stddev_samp(l{k}) FILTER (WHERE r IS NOT NULL) > 0
  THEN covar_samp(r, l{k}) / (stddev_samp(r) FILTER (WHERE l{k} IS NOT NULL) * stddev_samp(l{k}) FILTER (WHERE r IS NOT NULL)) END AS autocorr
FROM l GROUP BY symbol''' for k in (1, 5, 10, 20))}"""

VOLUME_PROFILE_SQL = f"""WITH {_R}, v AS (
  SELECT symbol, volume, r, volume / NULLIF(lag(volume) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS vc FROM rets)
SELECT symbol, avg(volume) AS mean_volume, quantile_cont(volume, 0.5) AS median_volume, stddev_samp(volume) AS std_volume,
  CASE WHEN count(*) FILTER (WHERE vc IS NOT NULL AND r IS NOT NULL) >= 2
       AND stddev_samp(vc) FILTER (WHERE r IS NOT NULL) > 0 AND stddev_samp(abs(r)) FILTER (WHERE vc IS NOT NULL) > 0
  THEN covar_samp(vc, abs(r)) / (stddev_samp(vc) FILTER (WHERE r IS NOT NULL) * stddev_samp(abs(r)) FILTER (WHERE vc IS NOT NULL)) END AS corr_volume_abs_return
FROM v GROUP BY symbol"""

RETURN_HISTOGRAM_SQL = f"""WITH {_R}, x AS (SELECT symbol, r FROM rets WHERE r IS NOT NULL),
rng AS (SELECT symbol, count(*) AS n, min(r) AS lo, max(r) AS hi FROM x GROUP BY symbol),
b AS (SELECT x.symbol, least(floor((r - lo) / ((hi - lo) / 100)), 99)::INT AS bin FROM x JOIN rng USING (symbol) WHERE hi > lo),
c AS (SELECT symbol, bin, count(*) AS c FROM b GROUP BY 1, 2),
g AS (SELECT symbol, n, lo, hi, unnest(range(100))::INT AS bin FROM rng WHERE hi > lo)
SELECT g.symbol, g.bin, lo + g.bin * (hi - lo) / 100 AS lo_edge, lo + (g.bin + 1) * (hi - lo) / 100 AS hi_edge,
  coalesce(c.c, 0)::BIGINT AS count, coalesce(c.c, 0) / (n * (hi - lo) / 100) AS density
FROM g LEFT JOIN c ON g.symbol = c.symbol AND g.bin = c.bin
UNION ALL SELECT symbol, 0, lo, hi, n::BIGINT, NULL FROM rng WHERE hi = lo"""

JARQUE_BERA_SQL = f"""WITH {_R}, x AS (SELECT symbol, r, avg(r) OVER (PARTITION BY symbol) AS m FROM rets WHERE r IS NOT NULL),
mo AS (SELECT symbol, count(*) AS n, avg((r - m) ^ 2) AS m2, avg((r - m) ^ 3) AS m3, avg((r - m) ^ 4) AS m4, max(r) > min(r) AS varies FROM x GROUP BY symbol),
s AS (SELECT symbol, n, n / 6.0 * ((m3 / m2 ^ 1.5) ^ 2 + (m4 / m2 ^ 2 - 3) ^ 2 / 4) AS statistic FROM mo WHERE n >= 3 AND varies)
SELECT symbol, n::BIGINT AS n, statistic, exp(-statistic / 2) AS p_value, exp(-statistic / 2) < 0.05 AS significant FROM s"""
