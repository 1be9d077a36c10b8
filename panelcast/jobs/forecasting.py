"""Jobs over submitted forecasts: error metrics, ensembles and cleaning of forecast values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.jobs.ingest import CLEAN_BARS_CTE as _CB
from panelcast.operators import forecasts as FC
from panelcast.sources.bars import load_indexed_bars
from panelcast.sources.tables import read_forecasts, read_runs


def forecast_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(latest forecast series, realised next-bar returns of the clean bars)."""
    series = FC.latest_forecasts(read_forecasts(spark, data_dir))
    labels = FC.forward_labels(load_indexed_bars(spark, data_dir))
    return series, labels


def forecast_metrics(spark, data_dir):
    """Error and direction metrics per model and instrument against realised next-bar returns."""
    return FC.forecast_metrics(*forecast_inputs(spark, data_dir))


def model_leaderboard(spark, data_dir):
    """Models ranked by forecast error pooled over all instruments."""
    return FC.model_leaderboard(*forecast_inputs(spark, data_dir))


def ensemble_mean(spark, data_dir):
    """Mean of the models' forecasts per instrument and bar."""
    return FC.ensemble_mean(FC.latest_forecasts(read_forecasts(spark, data_dir)))


def ensemble_median(spark, data_dir):
    """Median of the models' forecasts per instrument and bar."""
    return FC.ensemble_median(FC.latest_forecasts(read_forecasts(spark, data_dir)))


def ensemble_weighted(spark, data_dir):
    """Inverse-error weighted combination fitted on each instrument's first 80% of bars."""
    return FC.ensemble_weighted(*forecast_inputs(spark, data_dir))


def ensemble_stacking(spark, data_dir):
    """Ridge combination of the members fitted on each instrument's first 70% of labelled rows."""
    return FC.ensemble_stacking(*forecast_inputs(spark, data_dir))


def ensemble_members(spark, data_dir):
    """Each member's and the mean ensemble's metrics on the bars all members forecast."""
    return FC.ensemble_members(*forecast_inputs(spark, data_dir))


def residuals(spark, data_dir):
    """Forecast residuals y - p over time per model and instrument."""
    rows = FC.realised(*forecast_inputs(spark, data_dir))
    return rows.select(
        "model_name", "symbol", "ts", F.col("y").alias("actual"), F.col("p").alias("prediction"),
        (F.col("y") - F.col("p")).alias("residual"),
    )


def given_weight_blend(spark, data_dir):
    """Blend of all models' forecasts, each weighted by the inverse squared error of its best logged run."""
    rmse = F.try_element_at("metrics", F.lit("rmse"))
    known = read_runs(spark, data_dir).select("model_name", rmse.alias("e")).where("abs(e) < double('infinity')")
    weights = known.groupBy("model_name").agg((1 / (F.pow(F.min("e"), 2) + 1e-10)).alias("weight"))
    return FC.given_weight_blend(FC.latest_forecasts(read_forecasts(spark, data_dir)), weights)


# DuckDB SQL stating the expected results (test oracles).
LATEST_FORECASTS_CTE = """latest AS (
  SELECT model_name, symbol, ts, CASE WHEN isnan(predicted_return) THEN NULL ELSE predicted_return END AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, symbol, ts ORDER BY submitted_at DESC, forecast_id DESC) AS rn FROM forecasts
  ) WHERE rn = 1
)"""

LABELS_CTE = """labels AS (
  SELECT symbol, ts, close, lead(close) OVER (PARTITION BY symbol ORDER BY ts) / NULLIF(close, 0) - 1 AS label FROM clean_bars
)"""

REALISED_CTE = f"""{_CB}, {LATEST_FORECASTS_CTE}, {LABELS_CTE},
realised AS (
  SELECT l.model_name, l.symbol, l.ts, l.prediction AS p, b.label AS y
  FROM latest l JOIN labels b ON l.symbol = b.symbol AND l.ts = b.ts
  WHERE l.prediction IS NOT NULL AND b.label IS NOT NULL
)"""

FORECAST_METRICS_SQL = f"""WITH {REALISED_CTE},
steps AS (
  SELECT *, lag(y) OVER (PARTITION BY model_name, symbol ORDER BY ts) AS py, lag(p) OVER (PARTITION BY model_name, symbol ORDER BY ts) AS pp FROM realised
)
SELECT model_name, symbol, count(*)::BIGINT AS n, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
  1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*) + 1e-10) AS r2,
  CASE WHEN count(py) > 0 THEN (count(*) FILTER (WHERE py IS NOT NULL AND sign(y - py) = sign(p - pp)))::DOUBLE / count(py) ELSE 0.0 END AS directional_accuracy
FROM steps GROUP BY model_name, symbol"""

ENSEMBLE_MEAN_SQL = f"""WITH {LATEST_FORECASTS_CTE}
SELECT symbol, ts, count(*)::INT AS n_members, avg(prediction) AS prediction FROM latest WHERE prediction IS NOT NULL GROUP BY symbol, ts"""

ENSEMBLE_MEDIAN_SQL = f"""WITH {LATEST_FORECASTS_CTE}
SELECT symbol, ts, count(*)::INT AS n_members, median(prediction) AS prediction FROM latest WHERE prediction IS NOT NULL GROUP BY symbol, ts"""

GIVEN_WEIGHT_BLEND_SQL = f"""WITH {LATEST_FORECASTS_CTE},
best AS (
  SELECT model_name, 1 / (min(metrics['rmse']) ** 2 + 1e-10) AS w FROM experiment_runs WHERE isfinite(metrics['rmse']) GROUP BY model_name
)
SELECT symbol, ts, count(*)::INT AS n_models, sum(w * prediction) / sum(w) AS prediction
FROM latest JOIN best USING (model_name) WHERE prediction IS NOT NULL GROUP BY symbol, ts"""

RESIDUALS_SQL = f"""WITH {REALISED_CTE}
SELECT model_name, symbol, ts, y AS actual, p AS prediction, y - p AS residual FROM realised"""

MODEL_LEADERBOARD_SQL = f"""WITH {REALISED_CTE},
steps AS (
  SELECT *, lag(y) OVER (PARTITION BY model_name, symbol ORDER BY ts) AS py, lag(p) OVER (PARTITION BY model_name, symbol ORDER BY ts) AS pp FROM realised
),
m AS (
  SELECT model_name, count(*)::BIGINT AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
    1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*) + 1e-10) AS r2,
    CASE WHEN count(py) > 0 THEN (count(*) FILTER (WHERE py IS NOT NULL AND sign(y - py) = sign(p - pp)))::DOUBLE / count(py) ELSE 0.0 END AS directional_accuracy
  FROM steps GROUP BY model_name)
SELECT *, (row_number() OVER (ORDER BY rmse, model_name))::INT AS rank FROM m"""

ENSEMBLE_WEIGHTED_SQL = f"""WITH {REALISED_CTE},
mem AS (SELECT model_name, symbol, ts, prediction AS p FROM latest WHERE prediction IS NOT NULL),
t AS (SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i, count(*) OVER (PARTITION BY symbol) AS nt
      FROM (SELECT DISTINCT symbol, ts FROM mem)),
fit AS (SELECT symbol, ts FROM t WHERE i < floor(nt * CAST(0.8 AS DOUBLE))),
w AS (SELECT r.symbol, r.model_name, 1 / (avg((r.y - r.p) * (r.y - r.p)) + 1e-10) AS w
      FROM realised r JOIN fit USING (symbol, ts) GROUP BY r.symbol, r.model_name)
SELECT mem.symbol, mem.ts, sum(w.w * mem.p) / sum(w.w) AS prediction FROM mem JOIN w USING (symbol, model_name) GROUP BY mem.symbol, mem.ts"""

ENSEMBLE_MEMBERS_SQL = f"""WITH {REALISED_CTE},
mem AS (SELECT model_name, symbol, ts, prediction AS p FROM latest WHERE prediction IS NOT NULL),
nm AS (SELECT symbol, count(DISTINCT model_name) AS k FROM mem GROUP BY symbol),
full_ts AS (SELECT m.symbol, m.ts FROM mem m JOIN nm USING (symbol) GROUP BY m.symbol, m.ts, nm.k HAVING count(*) = nm.k),
rows AS (
  SELECT m.model_name, m.symbol, m.ts, m.p, l.label AS y FROM mem m JOIN full_ts USING (symbol, ts) JOIN labels l USING (symbol, ts) WHERE l.label IS NOT NULL
  UNION ALL
  SELECT 'ensemble_mean', m.symbol, m.ts, avg(m.p), any_value(l.label) FROM mem m JOIN full_ts USING (symbol, ts) JOIN labels l USING (symbol, ts)
  WHERE l.label IS NOT NULL GROUP BY m.symbol, m.ts),
steps AS (SELECT *, lag(y) OVER (PARTITION BY model_name, symbol ORDER BY ts) AS py, lag(p) OVER (PARTITION BY model_name, symbol ORDER BY ts) AS pp FROM rows)
SELECT symbol, model_name, count(*)::BIGINT AS n, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
  1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*) + 1e-10) AS r2,
  CASE WHEN count(py) > 0 THEN (count(*) FILTER (WHERE py IS NOT NULL AND sign(y - py) = sign(p - pp)))::DOUBLE / count(py) ELSE 0.0 END AS directional_accuracy
FROM steps GROUP BY symbol, model_name"""
