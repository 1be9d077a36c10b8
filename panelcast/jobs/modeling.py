"""Model training, scoring and validation jobs per instrument."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.jobs.features import labelled_bars, technical_rows
from panelcast.jobs.sentiment import known_sentiment
from panelcast.operators import inference as INF
from panelcast.operators import models as M
from panelcast.operators import prepare as P
from panelcast.operators import registry as R
from panelcast.operators import splits as SP
from panelcast.operators import technical as TA
from panelcast.plans import layout as L
from panelcast.session import checkpoint_dir, cut_lineage, input_fingerprint, stored, work_path
from panelcast.sources.bars import load_indexed_bars

TECH = TA.technical_columns()


def _positions(rows: DataFrame) -> DataFrame:
    """Renumber rows per symbol in ts order (positions among these rows)."""
    return L.index_rows(rows.drop(L.IDX) if L.IDX in rows.columns else rows, ["symbol"], ["ts"])


def aligned_small(spark, data_dir) -> DataFrame:
    """align_dataset rows with positions among labelled rows and their temporal split."""
    return SP.temporal_split(P.aligned_dataset(load_indexed_bars(spark, data_dir)))


def aligned_technical(spark, data_dir) -> DataFrame:
    """All 89 technical columns with the next-bar label, rows with a label, positions among them and split."""
    return technical_rows(labelled_bars(spark, data_dir)).select("symbol", "ts", *TECH, "label", L.IDX, "split")


def _with_next_bar(bars: DataFrame) -> DataFrame:
    """Add ``next_ts``, the time of the instrument's next bar, at which a bar's label is known."""

    def following(f, lay):
        W = L.WindowCols(lay)
        ts = W.lead(F.col("ts"))
        return L.WindowCols.drop(W.apply(f).withColumn("next_ts", ts))

    return L.windowed(bars, ["symbol"], following, ahead=1)


def ridge_forecast(spark, data_dir):
    """Ridge (alpha 1) per instrument on the training rows of the aligned dataset, with its coefficients."""
    rows = aligned_small(spark, data_dir).filter(F.col("split") == "train")
    fits = M.fit_ridge(rows, ["symbol"], P.ALIGN_FEATURES)
    return fits.select("symbol", "n_train", "intercept", *[F.col("coefs")[i].alias(f"coef_{f}") for i, f in enumerate(P.ALIGN_FEATURES)])


def batch_predict(spark, data_dir):
    """Every aligned row scored with its instrument's fitted ridge model."""
    rows = aligned_small(spark, data_dir)
    fits = M.fit_ridge(rows.filter(F.col("split") == "train"), ["symbol"], P.ALIGN_FEATURES)
    return M.predict(rows, fits, ["symbol"], P.ALIGN_FEATURES).select("symbol", "ts", "split", "prediction")


def retrain_and_score(spark, data_dir, registry_dir: str | None = None):
    """Every month a new ridge model of each instrument, which scores that month's bars.

    A month's model has learnt from all bars whose label was known before it
    began. Sums of each month's rows are taken once and added up for every
    later month. Models are registered under ``registry_dir``, by default one
    folder for each input, and loaded from there by their id.
    """
    registry_dir = registry_dir or os.path.join(checkpoint_dir(spark), "models", f"ridge-monthly-{input_fingerprint(spark, f'{data_dir}/price_bars.parquet')}")
    bars = load_indexed_bars(spark, data_dir)
    features = list(P.ALIGN_FEATURES)
    month = lambda c: F.date_format(c, "yyyy-MM")
    labels = _with_next_bar(bars.select("symbol", "ts", L.IDX, "label")).drop(L.IDX)
    rows = cut_lineage(P.model_features(bars).select("symbol", "ts", *features).join(labels, ["symbol", "ts"]).withColumn("version", month("ts")))

    known = M.products(rows.withColumn("known", month("next_ts")), ["symbol", "known"], features)
    months = rows.select("symbol", "version").distinct()
    cells = [F.sum(c).alias(c) for c in known.columns if c.startswith("_c")]
    before = known.join(months, "symbol").where("known < version").groupBy("symbol", "version", "_i").agg(*cells)
    fits = M.solve_ridge(M.as_matrices(before, ["symbol", "version"], len(features) + 2), ["symbol", "version"], len(features))
    fits = fits.select(
        F.concat(F.lit("ridge "), "symbol").alias("model_name"), "version", F.array(*map(F.lit, features)).alias("features"), "intercept", "coefs",
        F.create_map(F.lit("alpha"), F.lit("1.0"), F.lit("n_train"), F.col("n_train").cast("string")).alias("params"),
        F.create_map(F.lit("rmse"), F.col("rmse")).alias("metrics"),
    )
    models = R.register_models(spark, registry_dir, cut_lineage(fits))
    scored = R.score(rows.withColumn("model_id", R.model_id(F.concat(F.lit("ridge "), "symbol"), "version")), models, features)
    sizes = models.select("model_id", F.col("params")["n_train"].cast("bigint").alias("n_train"))
    return scored.join(sizes, "model_id").select("symbol", "ts", "version", "n_train", "prediction")


def pooled_forecast(spark, data_dir):
    """One ridge model for all instruments together, and its errors on each, also on those it never learnt from.

    All instruments are split on the same days, so no model learns from days on
    which another instrument is tested. Rows whose label is only known on a
    day of a later split are left out.
    """
    bars = load_indexed_bars(spark, data_dir)
    rows = cut_lineage(P.aligned_dataset(bars).join(_with_next_bar(bars.select("symbol", "ts", L.IDX)).drop(L.IDX), ["symbol", "ts"]))
    # One row for each calendar day, however many bars there are.
    days = rows.select(F.to_date("ts").alias("day"), F.lit(0).alias("pool")).distinct()
    days = days.withColumn(L.IDX, F.row_number().over(Window.partitionBy("pool").orderBy("day")) - 1)
    days = cut_lineage(SP.temporal_split(days, ["pool"]).where("split != 'embargo'").select("day", "split"))
    starts = F.broadcast(days.groupBy("split").agg(F.min("day").alias("start")).agg(F.map_from_entries(F.collect_list(F.struct("split", "start"))).alias("starts")))
    later = F.when(F.col("split") == "train", F.coalesce(F.col("starts")["validation"], F.col("starts")["test"])).when(F.col("split") == "validation", F.col("starts")["test"])
    kept = rows.withColumn("day", F.to_date("ts")).join(days, "day").withColumn("pool", F.lit(0)).join(starts.withColumn("pool", F.lit(0)), "pool")
    kept = cut_lineage(kept.where(later.isNull() | (F.to_date("next_ts") < later)).drop("starts"))

    train = kept.where("split = 'train'")
    fit = F.broadcast(M.fit_ridge(train, ["pool"], P.ALIGN_FEATURES))  # a single row
    scored = M.predict(kept, fit, ["pool"], P.ALIGN_FEATURES, "p").withColumnRenamed("label", "y")
    metrics = M.split_metrics(scored.select("symbol", "split", L.IDX, "p", "y"), ["symbol"], "split")
    own = train.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_train"))
    return metrics.join(own, "symbol", "left").select(
        "symbol", "split", F.col("n").alias("n_rows"), F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"), "mse", "rmse", "mae", "r2", "directional_accuracy"
    )


def news_value(spark, data_dir):
    """Whether the news known at each bar makes an instrument's next-bar forecasts better.

    Two ridge models learn from the same rows, one of them also from the
    sentiment known at the time. Their errors on the test rows are compared;
    a positive statistic means that news helped.
    """
    news = [f"sentiment_{c}" for c in ("raw", "sma_5", "sma_10", "sma_20")]
    known = known_sentiment(spark, data_dir).select("symbol", "ts", "n_items", *news)
    rows = cut_lineage(aligned_small(spark, data_dir).join(known, ["symbol", "ts"], "left"))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    for name, features in (("without", list(P.ALIGN_FEATURES)), ("with", [*P.ALIGN_FEATURES, *news])):
        fits = M.fit_ridge(train, ["symbol"], features)
        test = M.predict(test, fits, ["symbol"], features, f"p_{name}").withColumn(f"e_{name}", F.col("label") - F.col(f"p_{name}"))
    test = cut_lineage(test.select("symbol", "n_items", "e_without", "e_with"))
    errors = test.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("n_items") > 0).alias("n_with_news"),
        *[F.sqrt(F.avg(F.col(f"e_{name}") ** 2)).alias(f"rmse_{name}") for name in ("without", "with")],
    )
    sizes = train.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_train"))
    tested = INF.diebold_mariano(test, ["symbol"], "e_without", "e_with").drop("n")
    return sizes.join(errors, "symbol").join(tested, "symbol").select(
        "symbol", "n_train", "n_test", "n_with_news", "rmse_without", "rmse_with", "statistic", "p_value", "significant"
    )


def preprocess(spark, data_dir, fill: str = "ffill", scaling: str = "robust"):
    """Technical features of aligned rows after preprocessing fitted on each instrument's training rows.

    ``fill`` is ``ffill`` or ``interpolate``, ``scaling`` is ``robust``, ``standard``, ``minmax`` or ``none``.
    """
    rows = stored(aligned_technical(spark, data_dir), "technical_rows")
    stats = M.fit_preprocess(rows.filter(F.col("split") == "train"), ["symbol"], TECH, scaling=scaling)
    return M.apply_preprocess(rows, stats, ["symbol"], TECH, fill=fill).select("symbol", "ts", "split", *TECH)


def train_evaluate(spark, data_dir):
    """Per instrument: preprocessing and ridge fitted on train rows only, metrics on train, validation and test."""
    rows = stored(aligned_technical(spark, data_dir).filter(F.col("split") != "embargo"), "technical_rows")
    stats = M.fit_preprocess(rows.filter(F.col("split") == "train"), ["symbol"], TECH)
    prepped = cut_lineage(M.apply_preprocess(rows, stats, ["symbol"], TECH))
    fits = M.fit_ridge(prepped.filter(F.col("split") == "train"), ["symbol"], TECH)
    scored = M.predict(prepped, fits, ["symbol"], TECH, "p").withColumnRenamed("label", "y")
    m = M.split_metrics(scored.select("symbol", "split", L.IDX, "p", "y"), ["symbol"], "split")
    return m.select("symbol", "split", F.col("n").alias("n_rows"), "mse", "rmse", "mae", "r2", "directional_accuracy")


def _cv_rows(spark, data_dir):
    rows = aligned_technical(spark, data_dir)
    return rows.select("symbol", "ts", L.IDX, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in TECH], "label")


def _sizes(spark, data_dir) -> DataFrame:
    """symbol and ``n``, the number of its rows in ``_cv_rows``, from the bars alone."""
    return SP.series_sizes(load_indexed_bars(spark, data_dir).where("label is not null"), ["symbol"])


def walk_forward_cv(spark, data_dir):
    """Ridge refitted on expanding walk-forward folds with an embargo; fold errors and summary."""
    bounds = SP.walk_forward_bounds(_sizes(spark, data_dir), ["symbol"])
    return M.cross_validate(_cv_rows(spark, data_dir), bounds, ["symbol"], TECH)


def purged_cv(spark, data_dir):
    """Ridge refitted on purged k-fold splits with an embargo; fold errors and summary."""
    bounds = SP.purged_bounds(_sizes(spark, data_dir).filter(F.col("n") >= 5), ["symbol"])
    return M.cross_validate(_cv_rows(spark, data_dir), bounds, ["symbol"], TECH)


def param_search(spark, data_dir):
    """Random search, for each instrument, of a ridge model's penalty, group of features and length of history."""
    groups = {name: TA.technical_columns(indicators) for name, indicators in TA.GROUPS.items()}
    return M.search_ridge(_cv_rows(spark, data_dir), ["symbol"], {"all": TECH, **groups}, sizes=_sizes(spark, data_dir))


def model_comparison(spark, data_dir, runs_dir: str | None = None):
    """Several forecasters per instrument on the same time-ordered split; metrics per split; runs recorded.

    Models: ridge on the 89 technical features (alpha 1 and 10), ridge on the
    four core features, and a zero forecast. Each (model, instrument) gets a
    run record appended to a run table under ``runs_dir``.
    """
    rows = aligned_technical(spark, data_dir).filter(F.col("split") != "embargo")
    small = aligned_small(spark, data_dir).filter(F.col("split") != "embargo")
    core = list(P.ALIGN_FEATURES)
    train = F.col("split") == "train"
    sums = cut_lineage(M.moments(rows.filter(train), ["symbol"], TECH))
    tech = [(name, M.solve_ridge(sums, ["symbol"], len(TECH), alpha)) for name, alpha in (("ridge_tech_a1", 1.0), ("ridge_tech_a10", 10.0))]
    scored = []
    for frame, feats, models in (
        (rows, TECH, tech),
        (small, core, [("ridge_core_a1", M.fit_ridge(small.filter(train), ["symbol"], core))]),
    ):
        for name, fits in models:
            frame = M.predict(frame, fits, ["symbol"], feats, f"p_{name}")
        forecasts = F.array(*[F.struct(F.lit(name).alias("model_name"), F.col(f"p_{name}").alias("p")) for name, _ in models])
        found = frame.select("symbol", "split", L.IDX, F.col("label").alias("y"), F.explode(forecasts).alias("f"))
        scored.append(found.select("symbol", "split", L.IDX, "f.p", "y", "f.model_name"))
    scored.append(small.select("symbol", "split", L.IDX, F.lit(0.0).alias("p"), F.col("label").alias("y")).withColumn("model_name", F.lit("zero")))
    allrows = scored[0]
    for s in scored[1:]:
        allrows = allrows.unionByName(s)
    m = M.split_metrics(allrows, ["model_name", "symbol"], "split")
    out = cut_lineage(m.select("model_name", "symbol", "split", "n", "mse", "rmse", "mae", "r2", "directional_accuracy"))
    runs_dir = runs_dir or work_path(spark, "runs")
    session = uuid.uuid4().hex  # tells this call's runs from those of earlier ones
    runs = out.groupBy("model_name", "symbol").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat(F.col("split"), F.lit("_rmse")), F.col("rmse")))).alias("metrics")
    ).select(
        F.substring(F.sha2(F.concat_ws("|", F.lit(session), "model_name", "symbol"), 256), 1, 12).alias("run_id"),
        "model_name",
        F.create_map(F.lit("symbol"), F.col("symbol")).alias("params"),
        "metrics",
        F.array(F.lit("model_comparison")).alias("tags"),
        F.lit(None).cast("string").alias("notes"),
        F.localtimestamp().alias("created_at"),
    )
    runs.write.mode("append").parquet(os.path.join(runs_dir, "experiment_runs"))
    return out
