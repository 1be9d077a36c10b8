"""Rolling statistical feature jobs over the clean bars of every instrument."""

from __future__ import annotations

from panelcast.jobs.ingest import CLEAN_BARS_CTE as _CB
from panelcast.operators import statistical as S
from panelcast.sources.bars import load_indexed_bars


def statistic_job(spark, data_dir, *features):
    return S.statistical_features(load_indexed_bars(spark, data_dir), features)


def rolling_moments(spark, data_dir):
    """Rolling mean, deviation and coefficient of variation of one-bar returns."""
    return statistic_job(spark, data_dir, "rolling_moments")


def rolling_shape(spark, data_dir):
    """Rolling bias-corrected skewness and excess kurtosis of one-bar returns."""
    return statistic_job(spark, data_dir, "rolling_shape")


def rolling_autocorr(spark, data_dir):
    """Rolling 50-bar autocorrelation of returns at lags 1, 5 and 10."""
    return statistic_job(spark, data_dir, "rolling_autocorr")


def rolling_iqr(spark, data_dir):
    """Rolling interquartile range of one-bar returns."""
    return statistic_job(spark, data_dir, "rolling_iqr")


def tail_ratio(spark, data_dir):
    """Rolling ratio of the upper to the lower return tail."""
    return statistic_job(spark, data_dir, "tail_ratio")


def rolling_var_cvar(spark, data_dir):
    """Rolling historical 5% value at risk and conditional value at risk."""
    return statistic_job(spark, data_dir, "rolling_var_cvar")


def positive_ratio(spark, data_dir):
    """Rolling share of positive one-bar returns."""
    return statistic_job(spark, data_dir, "positive_ratio")


def approx_entropy(spark, data_dir):
    """Rolling approximate entropy of returns."""
    return statistic_job(spark, data_dir, "approx_entropy")


def shannon_entropy(spark, data_dir):
    """Rolling binned Shannon entropy of returns."""
    return statistic_job(spark, data_dir, "shannon_entropy")


def hurst(spark, data_dir):
    """Rolling 50-bar rescaled-range Hurst estimate."""
    return statistic_job(spark, data_dir, "hurst")


def variance_ratio(spark, data_dir):
    """Rolling ratio of long- to short-window return variance."""
    return statistic_job(spark, data_dir, "variance_ratio")


def trend_r2(spark, data_dir):
    """Rolling R-squared of the close against bar position."""
    return statistic_job(spark, data_dir, "trend_r2")


def vol_of_vol(spark, data_dir):
    """Rolling deviation of the 20-bar return deviation."""
    return statistic_job(spark, data_dir, "vol_of_vol")


def statistical_all(spark, data_dir):
    """All 44 rolling statistical columns in one job."""
    return statistic_job(spark, data_dir, *S.FEATURES)


# DuckDB SQL stating the expected result of the rolling moments (test oracle).
def _moment_cols(w: int) -> str:
    f = f"OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
    m = f"CASE WHEN count(r) {f} = {w} THEN avg(r) {f} END"
    s = f"CASE WHEN count(r) {f} = {w} THEN stddev_samp(r) {f} END"
    return f"{m} AS return_mean_{w}, {s} AS return_std_{w}, {s} / (abs({m}) + 1e-10) AS return_cv_{w}"


ROLLING_MOMENTS_SQL = f"""WITH {_CB}, rets AS (
  SELECT symbol, ts, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r FROM clean_bars)
SELECT symbol, ts, {", ".join(_moment_cols(w) for w in S.WINDOWS)} FROM rets"""
