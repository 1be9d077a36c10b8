"""Run and model-registry bookkeeping as table work.

Training runs and registered model versions are rows with parameter and
metric maps and tag arrays. A panel yields a run per instrument, model, fold
and trial, so these are tables queried with filters, rankings and
aggregations rather than files on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import is_finite

RUN_COLUMNS = ["run_id", "model_name", "params", "metrics", "tags", "notes", "created_at"]
METRICS = ("rmse", "mse", "mae", "r2", "directional_accuracy")


def readable(runs: DataFrame) -> DataFrame:
    """Records that can be used: an id, a model name, a creation time and maps present."""
    return runs.filter(
        F.col("run_id").isNotNull() & F.col("model_name").isNotNull() & F.col("created_at").isNotNull()
        & F.col("params").isNotNull() & F.col("metrics").isNotNull()
    )


def append_runs(spark, table_path: str, batch: DataFrame) -> DataFrame:
    """Append a batch of run records to the run table and return every stored record once per run_id.

    Records already stored (same run_id) are not appended again, so
    re-sending a batch is harmless; unreadable records are skipped.
    """
    from panelcast.session import path_exists

    batch = readable(batch.select(*RUN_COLUMNS)).dropDuplicates(["run_id"])
    if path_exists(spark, table_path):
        stored = spark.read.parquet(table_path).select("run_id")
        batch = batch.join(stored, "run_id", "left_anti")
    batch.write.mode("append").parquet(table_path)
    table = spark.read.parquet(table_path)
    w = Window.partitionBy("run_id").orderBy(F.col("created_at"))
    return readable(table).withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1).drop("_k").select(*RUN_COLUMNS)


def filter_runs(runs: DataFrame, model_name: str | None, tags: Sequence[str] = ()) -> DataFrame:
    """Runs of a model (exact name; None = all) carrying any of the tags (exact match), newest first, with table counts."""
    counts = runs.agg(F.count(F.lit(1)).alias("n_runs"), F.countDistinct("model_name").alias("n_models")).withColumn("_one", F.lit(1))
    sel = runs
    if model_name is not None:
        sel = sel.filter(F.col("model_name") == model_name)
    if tags:
        sel = sel.filter(F.arrays_overlap(F.col("tags"), F.array(*[F.lit(t) for t in tags])))
    w = Window.orderBy(F.col("created_at").desc(), F.col("run_id"))
    ranked = sel.select("run_id", "model_name", "created_at", F.row_number().over(w).cast("int").alias("pos"))
    # The counts are one row; attach them with an equi-join on a constant key.
    return ranked.withColumn("_one", F.lit(1)).join(F.broadcast(counts), "_one").select("run_id", "model_name", "created_at", "pos", "n_runs", "n_models")


def metric(col: str, name: str):
    v = F.try_element_at(F.col(col), F.lit(name))
    return F.when(is_finite(v), v)


def compare_runs(runs: DataFrame, order_metric: str = "rmse") -> DataFrame:
    """One flat row per run: the standard metrics, params, tags joined with ', ', and its position by a metric."""
    flat = runs.select(
        "run_id", "model_name", *[metric("metrics", m).alias(m) for m in METRICS], "params", F.array_join("tags", ", ").alias("tags")
    )
    w = Window.orderBy(F.col(order_metric).asc_nulls_last(), F.col("run_id"))
    return flat.withColumn("pos", F.row_number().over(w).cast("int"))


def best_records(records: DataFrame, id_col: str, source: str, by: str = "rmse") -> DataFrame:
    """Per model: the record with the smallest finite metric; ties to the newest, then the largest id."""
    r = records.select("model_name", F.col(id_col).alias("best_id"), metric("metrics", by).alias(by), "created_at").filter(F.col(by).isNotNull())
    w = Window.partitionBy("model_name").orderBy(F.col(by), F.col("created_at").desc(), F.col("best_id").desc())
    top = r.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1)
    return top.select(F.lit(source).alias("source"), "model_name", "best_id", by, "created_at")


def model_versions(registry: DataFrame) -> DataFrame:
    """Registered versions newest first per model, with a content-derived version id."""
    stamp = F.date_format(F.col("created_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    vid = F.substring(F.md5(F.concat_ws(":", F.col("model_name"), F.col("version"), stamp)), 1, 12)
    w = Window.partitionBy("model_name").orderBy(F.col("created_at").desc(), F.col("model_id"))
    n = Window.partitionBy("model_name")
    return registry.select(
        "model_id", "model_name", "version", "created_at", vid.alias("version_id"),
        F.row_number().over(w).cast("int").alias("pos"), F.count(F.lit(1)).over(n).alias("n_versions"),
    )
