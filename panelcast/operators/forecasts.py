"""Submitted forecasts: cleaning, realised labels, error metrics and ensembles.

A forecast series is one model's one-bar-ahead return forecasts for one
instrument. Submissions can be repeated; only the latest ``submitted_at``
(ties: larger ``forecast_id``) counts, and NaN means missing. The realised
value ``y`` of a forecast made at bar ``ts`` is the next bar's return
``close[t+1] / close[t] - 1`` of the clean bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import EPS, div
from panelcast.plans import layout as L

SERIES = ["model_name", "symbol"]


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per (model_name, symbol, ts): the latest submission, NaN as NULL.

    ``max_by`` over (submitted_at, forecast_id) is a combinable aggregate, so
    repeated submissions are reduced map-side before the shuffle.
    """
    p = F.col("predicted_return")
    rows = forecasts.select(
        "model_name", "symbol", "ts", "forecast_id", "submitted_at",
        F.when(~F.isnan(p), p).alias("prediction"),
    )
    order = F.struct("submitted_at", "forecast_id")
    latest = rows.groupBy("model_name", "symbol", "ts").agg(
        F.max_by(F.struct("prediction", "forecast_id", "submitted_at"), order).alias("_k")
    )
    return latest.select("model_name", "symbol", "ts", "_k.prediction", "_k.forecast_id", "_k.submitted_at")


def forward_labels(bars: DataFrame, horizon: int = 1, keys: Sequence[str] = ("symbol",), block_rows: int | None = None) -> DataFrame:
    """Clean bars with ``idx`` -> keys, ts, idx, close, label = close[t+h]/close[t] - 1.

    ``horizon = 0`` gives the close itself. The label is NULL on the last h
    bars of a series and where the close is 0.
    """
    keys = list(keys)
    if horizon == 1 and "label" in bars.columns:
        return bars.select(*keys, "ts", L.IDX, "close", "label")
    df = bars.select(*keys, "ts", L.IDX, "close")
    if horizon == 0:
        return df.withColumn("label", F.col("close"))

    def fn(f, lay):
        W = L.WindowCols(lay)
        nxt = W.lead(F.col("close"), horizon)
        f = W.apply(f)
        return L.WindowCols.drop(f.withColumn("label", div(nxt, F.col("close")) - 1))

    return L.windowed(df, keys, fn, ahead=horizon, block_rows=block_rows)


def realised(series: DataFrame, labels: DataFrame) -> DataFrame:
    """Forecast rows with a prediction, a bar and a realised value: model_name, symbol, ts, p, y."""
    have = series.filter(F.col("prediction").isNotNull()).select("model_name", "symbol", "ts", F.col("prediction").alias("p"))
    lab = labels.filter(F.col("label").isNotNull()).select("symbol", "ts", F.col("label").alias("y"))
    return have.join(lab, on=["symbol", "ts"], how="inner").select("model_name", "symbol", "ts", "p", "y")


def with_previous(rows: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str = "ts") -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row of the series.

    Rows are numbered per series (spread over day buckets, so a long series
    uses many tasks) and the lag runs on the block layout.
    """
    keys = list(keys)
    indexed = L.index_rows(rows, keys, [order])

    def fn(f, lay):
        W = L.WindowCols(lay)
        prev = {c: W.lag(F.col(c)) for c in cols}
        f = W.apply(f)
        return L.WindowCols.drop(f.select("*", *[e.alias(f"prev_{c}") for c, e in prev.items()]))

    return L.windowed(indexed, keys, fn, behind=1)


def _sign(c):
    return F.signum(c)


def error_metrics(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: n, mse, rmse, mae, r2, directional_accuracy.

    ``rows`` carries p, y and ``prev_p``, ``prev_y`` (NULL on a series' first
    row). r2 = 1 - SSres / (SStot + 1e-10); directional accuracy is the share
    of steps where the change of y and the change of p have the same sign.
    """
    keys = list(keys)
    err = F.col("y") - F.col("p")
    step = F.col("prev_y").isNotNull()
    same = _sign(F.col("y") - F.col("prev_y")) == _sign(F.col("p") - F.col("prev_p"))
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_ssr"),
        F.var_pop("y").alias("_vy"),
        F.count_if(step).alias("_steps"),
        F.count_if(step & same).alias("_hits"),
    )
    return agg.select(
        *keys,
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        (F.lit(1.0) - div(F.col("_ssr"), F.col("_vy") * F.col("n") + EPS)).alias("r2"),
        F.when(F.col("_steps") > 0, F.col("_hits") / F.col("_steps")).otherwise(F.lit(0.0)).alias("directional_accuracy"),
    )


def forecast_metrics(series: DataFrame, labels: DataFrame) -> DataFrame:
    rows = with_previous(realised(series, labels), SERIES, ["p", "y"])
    return error_metrics(rows, SERIES)


def model_leaderboard(series: DataFrame, labels: DataFrame) -> DataFrame:
    """Errors pooled per model over all instruments, ranked by rmse (ties by name)."""
    rows = with_previous(realised(series, labels), SERIES, ["p", "y"])
    m = error_metrics(rows, ["model_name"])
    from pyspark.sql import Window

    w = Window.orderBy("rmse", "model_name")
    return m.select("model_name", "n", "rmse", "mae", "r2", "directional_accuracy", F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# Ensembles
# ---------------------------------------------------------------------------


def _members(series: DataFrame) -> DataFrame:
    return series.filter(F.col("prediction").isNotNull()).select("model_name", "symbol", "ts", F.col("prediction").alias("p"))


def ensemble_mean(series: DataFrame) -> DataFrame:
    return _members(series).groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).cast("int").alias("n_members"), F.avg("p").alias("prediction")
    )


def ensemble_median(series: DataFrame) -> DataFrame:
    """Median of the members at each bar; groups hold at most one row per model."""
    return _members(series).groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).cast("int").alias("n_members"), F.median("p").alias("prediction")
    )


def ensemble_weighted(series: DataFrame, labels: DataFrame, fit_share: float = 0.8) -> DataFrame:
    """Inverse-MSE weights fitted on the first ``fit_share`` of each instrument's forecast bars."""
    mem = _members(series)
    bars_t = mem.select("symbol", "ts").distinct()
    bars_t = L.index_rows(bars_t, ["symbol"], ["ts"])
    n_t = bars_t.groupBy("symbol").agg(F.count(F.lit(1)).alias("_nt"))
    fit_t = bars_t.join(n_t, "symbol").filter(F.col(L.IDX) < F.floor(F.col("_nt").cast("double") * fit_share)).select("symbol", "ts")
    lab = labels.filter(F.col("label").isNotNull()).select("symbol", "ts", F.col("label").alias("y"))
    fit_rows = mem.join(fit_t, ["symbol", "ts"]).join(lab, ["symbol", "ts"])
    weights = fit_rows.groupBy("symbol", "model_name").agg(
        (F.lit(1.0) / (F.avg((F.col("y") - F.col("p")) ** 2) + EPS)).alias("w")
    )
    comb = mem.join(weights, ["symbol", "model_name"], "inner")
    return comb.groupBy("symbol", "ts").agg((F.sum(F.col("w") * F.col("p")) / F.sum("w")).alias("prediction"))


def common_rows(series: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Member rows at the bars where every model with forecasts for the instrument has a prediction.

    With ``labels``, only bars with a realised value count. Returns
    model_name, symbol, ts, p (and y).
    """
    mem = _members(series)
    n_models = mem.groupBy("symbol").agg(F.countDistinct("model_name").alias("_nm"))
    per_bar = mem.groupBy("symbol", "ts").agg(F.count(F.lit(1)).alias("_k"))
    full = per_bar.join(n_models, "symbol").filter(F.col("_k") == F.col("_nm")).select("symbol", "ts")
    if labels is not None:
        lab = labels.filter(F.col("label").isNotNull()).select("symbol", "ts", F.col("label").alias("y"))
        full = full.join(lab, ["symbol", "ts"])
    return mem.join(full, ["symbol", "ts"])


def ensemble_members(series: DataFrame, labels: DataFrame) -> DataFrame:
    """Metrics of each member and of their mean on the bars all members forecast."""
    rows = common_rows(series, labels)
    mean = rows.groupBy("symbol", "ts").agg(F.avg("p").alias("p"), F.first("y").alias("y")).select(
        F.lit("ensemble_mean").alias("model_name"), "symbol", "ts", "p", "y"
    )
    allrows = rows.select("model_name", "symbol", "ts", "p", "y").unionByName(mean)
    prev = with_previous(allrows, SERIES, ["p", "y"])
    m = error_metrics(prev, SERIES)
    return m.select("symbol", "model_name", "n", "mse", "rmse", "mae", "r2", "directional_accuracy")


def ensemble_stacking(series: DataFrame, labels: DataFrame, fit_share: float = 0.7, alpha: float = 1.0) -> DataFrame:
    """Ridge combination of the members, fitted on the labelled ones of the first ``fit_share`` of each instrument's rows.

    Rows are the bars where every member of the instrument has a prediction.
    """
    from panelcast.operators.ridge import ridge_fit_long

    rows = common_rows(series)
    lab = labels.filter(F.col("label").isNotNull()).select("symbol", "ts", F.col("label").alias("y"))
    bars = L.index_rows(rows.select("symbol", "ts").distinct(), ["symbol"], ["ts"])
    n = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    early = bars.join(n, "symbol").filter(F.col(L.IDX) < F.floor(F.col("_n").cast("double") * fit_share))
    fit_ts = early.select("symbol", "ts").join(lab, ["symbol", "ts"])
    fit_rows = rows.join(fit_ts, ["symbol", "ts"])
    coefs, inter = ridge_fit_long(fit_rows, ["symbol"], "model_name", "p", "y", alpha=alpha)
    combo = rows.join(coefs, ["symbol", "model_name"]).groupBy("symbol", "ts").agg(F.sum(F.col("coef") * F.col("p")).alias("_s"))
    return combo.join(inter, "symbol").select("symbol", "ts", (F.col("intercept") + F.col("_s")).alias("prediction"))


def given_weight_blend(series: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted mean of the predictions at each bar, and how many models it has.

    ``weights`` has one row per ``model_name`` with a positive ``weight``;
    models without a weight are left out.
    """
    rows = series.where("prediction is not null").join(weights.select("model_name", "weight"), "model_name")
    blend = F.sum(F.col("weight") * F.col("prediction")) / F.sum("weight")
    return rows.groupBy("symbol", "ts").agg(F.count("*").cast("int").alias("n_models"), blend.alias("prediction"))
