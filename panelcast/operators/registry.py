"""Registry of fitted linear models: versioned coefficient tables that later sessions load and score with.

A registration adds one batch of models as a whole, so readers never see half
of it. A model's id follows from its name and version; a version that is
already registered stays as it is.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import list_folders, path_exists

MODELS = (
    "model_id string, model_name string, version string, features array<string>, intercept double, coefs array<double>, "
    "params map<string,string>, metrics map<string,double>, tags array<string>, created_at timestamp_ntz"
)
_GIVEN = ["model_name", "version", "features", "intercept", "coefs", "params", "metrics", "tags"]


def model_id(name: Column | str, version: Column | str) -> Column:
    return F.substring(F.md5(F.to_json(F.array(name, version))), 1, 12)


def read_models(spark: SparkSession, folder: str) -> DataFrame:
    """All registered models."""
    batches = [os.path.join(folder, b) for b in sorted(list_folders(spark, folder))]
    batches = [b for b in batches if path_exists(spark, os.path.join(b, "_SUCCESS"))]
    return spark.read.schema(MODELS).parquet(*batches) if batches else spark.createDataFrame([], MODELS)


def register_models(spark: SparkSession, folder: str, fits: DataFrame) -> DataFrame:
    """Add models that aren't registered yet and return the registry.

    ``fits`` has the columns of the registry but ``model_id`` and
    ``created_at``; ``tags`` may be missing. Raises ``ValueError`` if a model
    isn't fitted: it needs an intercept and a finite coefficient for each feature.
    """
    if "tags" not in fits.columns:
        fits = fits.withColumn("tags", F.array().cast("array<string>"))
    numbers = F.concat(F.array("intercept"), "coefs")
    fitted = (F.size("coefs") == F.size("features")) & F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    unfit = fits.where(~F.coalesce(fitted, F.lit(False))).select("model_name", "version").first()
    if unfit:
        raise ValueError(f"{unfit[0]} {unfit[1]} is not fitted")
    known = read_models(spark, folder)
    new = fits.select(model_id("model_name", "version").alias("model_id"), *_GIVEN, F.localtimestamp().alias("created_at"))
    new = new.dropDuplicates(["model_id"]).join(known.select("model_id"), "model_id", "left_anti")
    number = 1 + max(map(int, list_folders(spark, folder)), default=0)
    new.write.mode("error").parquet(os.path.join(folder, f"{number:09d}"))
    return read_models(spark, folder)


def score(rows: DataFrame, models: DataFrame, features: Sequence[str], out: str = "prediction") -> DataFrame:
    """Rows with a ``model_id``, plus that model's forecast; NULL features count as 0, rows of unknown models are left out.

    Coefficients are matched to ``features`` by name. A model that uses other features fails.
    """
    given = F.create_map(*[c for f in features for c in (F.lit(f), F.coalesce(F.col(f).cast("double"), F.lit(0.0)))])
    value = lambda name: F.coalesce(F.element_at(given, name), F.raise_error(F.concat(F.lit("no column for feature "), name)).cast("double"))
    terms = F.zip_with("_features", "_coefs", lambda name, c: c * value(name))
    own = models.select("model_id", F.col("features").alias("_features"), F.col("coefs").alias("_coefs"), F.col("intercept").alias("_intercept"))
    forecast = F.col("_intercept") + F.aggregate(terms, F.lit(0.0), lambda total, t: total + t)
    return rows.join(own, "model_id").withColumn(out, forecast).drop("_features", "_coefs", "_intercept")
