"""Run and registry jobs over the experiment and model-registry tables."""

from __future__ import annotations

import os

from panelcast.operators import runs as R
from panelcast.session import work_path
from panelcast.sources.tables import read_registry, read_runs

DEFAULT_MODEL = "gbr_depth6"
DEFAULT_TAGS = ("prod", "baseline")


def runs_log(spark, data_dir, table_path: str | None = None):
    """Append the run records to a run table (empty unless given) and reload every readable record."""
    table_path = table_path or os.path.join(work_path(spark, "runs"), "experiment_runs")
    return R.append_runs(spark, table_path, read_runs(spark, data_dir))


def runs_filter(spark, data_dir, model_name: str | None = DEFAULT_MODEL, tags=DEFAULT_TAGS):
    """Runs of a model carrying any of the tags, newest first, with run and model counts."""
    return R.filter_runs(read_runs(spark, data_dir), model_name, list(tags))


def runs_compare(spark, data_dir):
    """Run metrics and parameters flattened to one comparable row per run, ordered by rmse."""
    return R.compare_runs(read_runs(spark, data_dir))


def runs_best(spark, data_dir):
    """Best run and best registered version per model by rmse."""
    runs = R.best_records(read_runs(spark, data_dir), "run_id", "runs")
    reg = R.best_records(read_registry(spark, data_dir), "model_id", "registry")
    return runs.unionByName(reg)


def model_versions(spark, data_dir):
    """Registered model versions per model, newest first, with a content-derived version id."""
    return R.model_versions(read_registry(spark, data_dir))


# DuckDB SQL stating the expected results (test oracles).
RUNS_FILTER_SQL = """SELECT run_id, model_name, created_at, (row_number() OVER (ORDER BY created_at DESC, run_id))::INT AS pos,
  (SELECT count(*) FROM experiment_runs)::BIGINT AS n_runs, (SELECT count(DISTINCT model_name) FROM experiment_runs)::BIGINT AS n_models
FROM experiment_runs WHERE model_name = 'gbr_depth6' AND list_has_any(tags, ['prod', 'baseline'])"""

_METRIC = "CASE WHEN isfinite(metrics['{m}']) THEN metrics['{m}'] END"

RUNS_COMPARE_SQL = f"""SELECT run_id, model_name, {", ".join(_METRIC.format(m=m) + f" AS {m}" for m in ("rmse", "mse", "mae", "r2", "directional_accuracy"))},
  params, array_to_string(tags, ', ') AS tags,
  (row_number() OVER (ORDER BY {_METRIC.format(m='rmse')} ASC NULLS LAST, run_id))::INT AS pos
FROM experiment_runs"""

RUNS_BEST_SQL = f"""SELECT source, model_name, best_id, rmse, created_at FROM (
  SELECT 'runs' AS source, model_name, run_id AS best_id, {_METRIC.format(m='rmse')} AS rmse, created_at,
    row_number() OVER (PARTITION BY model_name ORDER BY {_METRIC.format(m='rmse')}, created_at DESC, run_id DESC) AS k
  FROM experiment_runs WHERE {_METRIC.format(m='rmse')} IS NOT NULL
  UNION ALL
  SELECT 'registry', model_name, model_id, {_METRIC.format(m='rmse')}, created_at,
    row_number() OVER (PARTITION BY model_name ORDER BY {_METRIC.format(m='rmse')}, created_at DESC, model_id DESC)
  FROM registry_entries WHERE {_METRIC.format(m='rmse')} IS NOT NULL
) WHERE k = 1"""

MODEL_VERSIONS_SQL = """SELECT model_id, model_name, version, created_at,
  substr(md5(model_name || ':' || version || ':' || strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')), 1, 12) AS version_id,
  (row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC, model_id))::INT AS pos,
  (count(*) OVER (PARTITION BY model_name))::BIGINT AS n_versions
FROM registry_entries"""

RUNS_LOG_SQL = """SELECT run_id, model_name, params, metrics, tags, notes, created_at FROM experiment_runs
WHERE run_id IS NOT NULL AND model_name IS NOT NULL AND created_at IS NOT NULL AND params IS NOT NULL AND metrics IS NOT NULL"""
