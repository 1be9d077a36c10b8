"""Preprocessing, labelling, dataset assembly and split jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelcast.jobs.forecasting import LABELS_CTE, LATEST_FORECASTS_CTE
from panelcast.jobs.ingest import CLEAN_BARS_CTE as _CB
from panelcast.operators import forecasts as FC
from panelcast.operators import prepare as P
from panelcast.operators import splits as SP
from panelcast.plans import layout as L
from panelcast.sources.bars import load_indexed_bars
from panelcast.sources.tables import read_forecasts

SERIES = ["model_name", "symbol"]


def _returns(spark, data_dir):
    return P.bar_returns(load_indexed_bars(spark, data_dir))


def clip_outliers(spark, data_dir):
    """One-bar returns and volumes clipped to mean +/- 5 deviations per instrument."""
    df = P.clip_outliers(_returns(spark, data_dir), ["symbol"], ["r", "volume"])
    return df.select("symbol", "ts", "r_clipped", "volume_clipped")


def _scaled(spark, data_dir, method):
    df = P.scale(_returns(spark, data_dir), ["symbol"], ["r", "volume"], method)
    return df.select("symbol", "ts", "r_scaled", "volume_scaled")


def scale_standard(spark, data_dir):
    """Returns and volumes standardised per instrument (population deviation)."""
    return _scaled(spark, data_dir, "standard")


def scale_robust(spark, data_dir):
    """Returns and volumes scaled per instrument by median and interquartile range."""
    return _scaled(spark, data_dir, "robust")


def scale_minmax(spark, data_dir):
    """Returns and volumes scaled per instrument to [0, 1]."""
    return _scaled(spark, data_dir, "minmax")


def _forecast_series(spark, data_dir):
    return L.index_rows(FC.latest_forecasts(read_forecasts(spark, data_dir)), SERIES, ["ts"])


def fill_forward(spark, data_dir):
    """Missing forecast values filled forward, then backward, then with zero, per model and instrument."""
    df = P.fill_series(_forecast_series(spark, data_dir), SERIES, "prediction", "ffill")
    return df.select(*SERIES, "ts", "value")


def fill_interpolate(spark, data_dir):
    """Missing forecast values linearly interpolated in row position per model and instrument."""
    df = P.fill_series(_forecast_series(spark, data_dir), SERIES, "prediction", "interpolate")
    return df.select(*SERIES, "ts", "value")


def sanitize(spark, data_dir):
    """Every forecast value made finite (missing and non-finite become 0) with a completeness flag."""
    df = P.sanitize(read_forecasts(spark, data_dir), "predicted_return")
    return df.select("forecast_id", "value", "complete")


def forward_target(spark, data_dir):
    """Next-bar return label of every clean bar."""
    return FC.forward_labels(load_indexed_bars(spark, data_dir)).select("symbol", "ts", "label")


def align_dataset(spark, data_dir):
    """Four model features side by side with the next-bar label, for bars that have a label."""
    return P.aligned_dataset(load_indexed_bars(spark, data_dir)).select("symbol", "ts", *P.ALIGN_FEATURES, "label")


def sequence_windows(spark, data_dir):
    """60-row look-back windows of the four model features paired with each bar's label."""
    return P.sequence_windows(P.aligned_dataset(load_indexed_bars(spark, data_dir)))


def sequence_predict(spark, data_dir):
    """Windows scored by a supplied sequence scorer (here the window mean of return_mean_20); NULL in warm-up."""
    rows = P.aligned_dataset(load_indexed_bars(spark, data_dir))
    return P.sequence_scores(rows, P.mean_of_feature(3))


def temporal_split(spark, data_dir):
    """Train, validation, test or embargo label for every clean bar by position."""
    df = SP.temporal_split(load_indexed_bars(spark, data_dir))
    return df.select("symbol", "ts", L.IDX, "split")


def _sizes(spark, data_dir):
    return SP.series_sizes(load_indexed_bars(spark, data_dir), ["symbol"])


def walk_forward_folds(spark, data_dir):
    """Expanding walk-forward fold bounds with an embargo per instrument."""
    return SP.walk_forward_bounds(_sizes(spark, data_dir), ["symbol"])


def purged_folds(spark, data_dir):
    """Purged k-fold bounds with an embargo around each test block per instrument."""
    return SP.purged_bounds(_sizes(spark, data_dir), ["symbol"])


def tuning_folds(spark, data_dir):
    """Expanding fold bounds for scoring hyperparameter trials per instrument."""
    return SP.tuning_bounds(_sizes(spark, data_dir), ["symbol"])


# DuckDB SQL stating the expected results (test oracles).
FORWARD_TARGET_SQL = f"""WITH {_CB}
SELECT symbol, ts, lead(close) OVER (PARTITION BY symbol ORDER BY ts) / NULLIF(close, 0) - 1 AS label FROM clean_bars"""

TEMPORAL_SPLIT_SQL = f"""WITH {_CB}, s AS (
  SELECT symbol, ts, (row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1)::BIGINT AS idx, count(*) OVER (PARTITION BY symbol) AS n FROM clean_bars)
SELECT symbol, ts, idx,
  CASE WHEN idx < floor(n * CAST(0.7 AS DOUBLE)) THEN 'train'
       WHEN idx >= floor(n * CAST(0.7 AS DOUBLE)) + 10 AND idx < floor(n * CAST(0.85 AS DOUBLE)) THEN 'validation'
       WHEN idx >= floor(n * CAST(0.85 AS DOUBLE)) + 10 THEN 'test' ELSE 'embargo' END AS split
FROM s"""

SANITIZE_SQL = """SELECT forecast_id, CASE WHEN isfinite(predicted_return) THEN predicted_return ELSE 0.0 END AS value,
  coalesce(isfinite(predicted_return), false) AS complete FROM forecasts"""

_RETURNS_CTE = f"""{_CB}, rets AS (
  SELECT symbol, ts, volume, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r FROM clean_bars)"""

SCALE_MINMAX_SQL = f"""WITH {_RETURNS_CTE}, st AS (
  SELECT symbol, min(r) AS rlo, max(r) - min(r) AS rs, min(volume) AS vlo, max(volume) - min(volume) AS vs FROM rets GROUP BY symbol)
SELECT symbol, ts, (r - rlo) / CASE WHEN rs = 0 OR rs IS NULL THEN 1 ELSE rs END AS r_scaled,
  (volume - vlo) / CASE WHEN vs = 0 OR vs IS NULL THEN 1 ELSE vs END AS volume_scaled
FROM rets JOIN st USING (symbol)"""

SCALE_STANDARD_SQL = f"""WITH {_RETURNS_CTE}, st AS (
  SELECT symbol, avg(r) AS rm, stddev_pop(r) AS rs, avg(volume) AS vm, stddev_pop(volume) AS vs FROM rets GROUP BY symbol)
SELECT symbol, ts, (r - rm) / CASE WHEN rs = 0 OR rs IS NULL THEN 1 ELSE rs END AS r_scaled,
  (volume - vm) / CASE WHEN vs = 0 OR vs IS NULL THEN 1 ELSE vs END AS volume_scaled
FROM rets JOIN st USING (symbol)"""

SCALE_ROBUST_SQL = f"""WITH {_RETURNS_CTE}, st AS (
  SELECT symbol, quantile_cont(r, 0.5) AS rm, quantile_cont(r, 0.75) - quantile_cont(r, 0.25) AS rs,
         quantile_cont(volume, 0.5) AS vm, quantile_cont(volume, 0.75) - quantile_cont(volume, 0.25) AS vs FROM rets GROUP BY symbol)
SELECT symbol, ts, (r - rm) / CASE WHEN rs = 0 OR rs IS NULL THEN 1 ELSE rs END AS r_scaled,
  (volume - vm) / CASE WHEN vs = 0 OR vs IS NULL THEN 1 ELSE vs END AS volume_scaled
FROM rets JOIN st USING (symbol)"""

CLIP_OUTLIERS_SQL = f"""WITH {_RETURNS_CTE}, st AS (
  SELECT symbol, avg(r) AS rm, coalesce(NULLIF(stddev_samp(r), 0), 1) AS rs, avg(volume) AS vm, coalesce(NULLIF(stddev_samp(volume), 0), 1) AS vs FROM rets GROUP BY symbol)
SELECT symbol, ts, CASE WHEN r IS NOT NULL THEN least(greatest(r, rm - 5 * rs), rm + 5 * rs) END AS r_clipped,
  CASE WHEN volume IS NOT NULL THEN least(greatest(volume, vm - 5 * vs), vm + 5 * vs) END AS volume_clipped
FROM rets JOIN st USING (symbol)"""

WALK_FORWARD_FOLDS_SQL = f"""WITH {_CB}, n AS (SELECT symbol, count(*) AS n, floor((count(*) - 252) / 5) AS t FROM clean_bars GROUP BY symbol),
f AS (SELECT symbol, n, t, unnest(range(5)) AS fold FROM n),
b AS (SELECT symbol, fold::INT AS fold, 0::BIGINT AS tr_lo, (252 + fold * t)::BIGINT AS tr_hi, (252 + fold * t + 10)::BIGINT AS te_lo,
             least(252 + fold * t + 10 + t, n)::BIGINT AS te_hi FROM f)
SELECT symbol, fold, 'train' AS role, tr_lo AS lo, tr_hi AS hi FROM b WHERE te_hi > te_lo
UNION ALL SELECT symbol, fold, 'test', te_lo, te_hi FROM b WHERE te_hi > te_lo"""

TUNING_FOLDS_SQL = f"""WITH {_CB}, n AS (SELECT symbol, floor(count(*) / 6) AS s FROM clean_bars GROUP BY symbol),
f AS (SELECT symbol, s, unnest(range(5)) AS fold FROM n WHERE s > 0)
SELECT symbol, fold::INT AS fold, 'train' AS role, 0::BIGINT AS lo, ((fold + 1) * s)::BIGINT AS hi FROM f
UNION ALL SELECT symbol, fold::INT, 'validation', ((fold + 1) * s)::BIGINT, ((fold + 2) * s)::BIGINT FROM f"""

PURGED_FOLDS_SQL = f"""WITH {_CB}, n AS (SELECT symbol, count(*) AS n, floor(count(*) / 5) AS s, floor(count(*) * CAST(0.01 AS DOUBLE)) AS e FROM clean_bars GROUP BY symbol),
f AS (SELECT symbol, n, s, e, unnest(range(5)) AS fold FROM n),
p AS (
  SELECT symbol, fold::INT AS fold, 'test' AS role, 0 AS part, (fold * s)::BIGINT AS lo, ((fold + 1) * s)::BIGINT AS hi FROM f
  UNION ALL SELECT symbol, fold::INT, 'train', 0, 0::BIGINT, greatest(fold * s - e, 0)::BIGINT FROM f
  UNION ALL SELECT symbol, fold::INT, 'train', 1, least((fold + 1) * s + e, n)::BIGINT, n::BIGINT FROM f)
SELECT symbol, fold, role, part::INT AS part, lo, hi FROM p WHERE hi > lo"""

FILL_FORWARD_SQL = f"""WITH {LATEST_FORECASTS_CTE}
SELECT model_name, symbol, ts, coalesce(
  last_value(prediction IGNORE NULLS) OVER (PARTITION BY model_name, symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  first_value(prediction IGNORE NULLS) OVER (PARTITION BY model_name, symbol ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
  0.0) AS value
FROM latest"""

SEQUENCE_PREDICT_SQL = f"""WITH {_CB}, {LABELS_CTE},
r AS (SELECT symbol, ts, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r FROM clean_bars),
m AS (SELECT symbol, ts, CASE WHEN count(r) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
        THEN avg(r) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS return_mean_20 FROM r),
a AS (SELECT l.symbol, l.ts, m.return_mean_20, row_number() OVER (PARTITION BY l.symbol ORDER BY l.ts) - 1 AS i
      FROM labels l JOIN m USING (symbol, ts) WHERE l.label IS NOT NULL)
SELECT symbol, ts, CASE WHEN i >= 60 THEN sum(coalesce(return_mean_20, 0.0)) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) / 60 END AS prediction
FROM a"""
