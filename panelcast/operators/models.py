"""Forecasters, preprocessing fits and validation over fold bounds.

Linear models per group (instrument, fold, trial) are fitted from summed
outer products of ``[1, x, y]``: each task multiplies its rows per group in
NumPy, and Spark adds the cells up. The solve happens on that small table. Ridge penalises every coefficient except
the intercept. Because a fold's moments do not depend on the penalty,
hyperparameter trials reuse them and never rescan the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.numeric import EPS, is_finite
from panelcast.functions.quantiles import quantile_table
from panelcast.operators.forecasts import error_metrics
from panelcast.operators.inference import as_matrices, summed_products
from panelcast.plans import layout as L
from panelcast.session import cut_lineage

# ---------------------------------------------------------------------------
# Moments and solves
# ---------------------------------------------------------------------------


PARAMETER_BYTES = 256_000_000  # a table of a few numbers for each series is sent to every task up to this size


def join_parameters(rows: DataFrame, table: DataFrame, keys: Sequence[str], numbers: int) -> DataFrame:
    """Rows joined to ``table``, which has about ``numbers`` numbers a row and few rows for each series.

    Spark's own bound for sending a table to all tasks doesn't know how wide
    the rows are that stay where they are for it.
    """
    table = cut_lineage(table)
    small = table.count() * 8 * (numbers + 8) <= PARAMETER_BYTES
    return rows.join(F.broadcast(table) if small else table, list(keys))


def design(features: Sequence[str], label: str = "label") -> F.Column:
    """z = [1, x_1..x_k (NULL as 0), y]."""
    xs = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]
    return F.array(F.lit(1.0), *xs, F.col(label).cast("double"))


def products(rows: DataFrame, keys: Sequence[str], features: Sequence[str], label: str = "label") -> DataFrame:
    """Summed outer products of z over the rows with a label, one row for each group and matrix row."""
    z = rows.filter(F.col(label).isNotNull()).select(*keys, design(features, label).alias("z"))
    return summed_products(z, keys, len(features) + 2)


def moments(rows: DataFrame, keys: Sequence[str], features: Sequence[str], label: str = "label") -> DataFrame:
    """keys, _zz: the flattened (k+2)^2 matrix of summed outer products of z."""
    return as_matrices(products(rows, keys, features, label), keys, len(features) + 2)


def fold_moments(rows: DataFrame, bounds: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """keys, fold, role, _zz for each range of ``bounds`` (keys, fold, role, lo, hi), reading each row once.

    All bounds of a series cut it into pieces that don't overlap. Their
    products are summed first; those of a fold are the sum over its pieces.
    """
    keys = list(keys)
    cuts = bounds.groupBy(*keys).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("lo", "hi"))))).alias("_cuts"))
    start = F.array_max(F.filter("_cuts", lambda c: c <= F.col(L.IDX)))
    pieces = products(join_parameters(rows, cuts, keys, 50).withColumn("_start", start).where("_start is not null"), [*keys, "_start"], features)
    ranges = bounds.select(*keys, "fold", "role", "lo", "hi")
    covered = pieces.join(ranges, keys).where((F.col("_start") >= F.col("lo")) & (F.col("_start") < F.col("hi")))
    cells = [c for c in pieces.columns if c.startswith("_c")]
    group = [*keys, "fold", "role"]
    return as_matrices(covered.groupBy(*group, "_i").agg(*[F.sum(c).alias(c) for c in cells]), group, len(features) + 2)


def ridge_from_moments(m: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Intercept and coefficients from the moment matrix of [1, x, y]."""
    w = m.shape[0]
    k = w - 2
    n = m[0, 0]
    sx = m[0, 1 : k + 1]
    sy = m[0, w - 1]
    sxx = m[1 : k + 1, 1 : k + 1]
    sxy = m[1 : k + 1, w - 1]
    mx, my = sx / n, sy / n
    cxx = sxx - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    b = np.linalg.solve(cxx + alpha * np.eye(k), cxy)
    return float(my - mx @ b), b


def sse_from_moments(m: np.ndarray, a: float, b: np.ndarray) -> float:
    """Sum of squared errors of y - a - x.b over the rows behind ``m``."""
    w = m.shape[0]
    beta = np.concatenate([[a], b])
    xtx = m[: w - 1, : w - 1]
    xty = m[: w - 1, w - 1]
    return float(m[w - 1, w - 1] - 2 * beta @ xty + beta @ xtx @ beta)


def fit_ridge(rows: DataFrame, keys: Sequence[str], features: Sequence[str], label: str = "label", alpha: float = 1.0, min_rows: int = 2) -> DataFrame:
    """keys, n_train, intercept, coefs (array in feature order) and rmse, the error on the rows of the fit."""
    return solve_ridge(moments(rows, keys, features, label), keys, len(features), alpha, min_rows)


def solve_ridge(mom: DataFrame, keys: Sequence[str], k: int, alpha: float = 1.0, min_rows: int = 2) -> DataFrame:
    """Ridge fits of ``k`` features from moment matrices; groups with fewer than ``min_rows`` rows have none."""
    keys = list(keys)
    key_fields = [f for f in mom.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("n_train", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("coefs", T.ArrayType(T.DoubleType())),
            T.StructField("rmse", T.DoubleType()),
        ]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            m = np.asarray(row["_zz"], dtype=float).reshape(k + 2, k + 2)
            if m[0, 0] < min_rows:
                continue
            a, b = ridge_from_moments(m, alpha)
            rmse = math.sqrt(max(sse_from_moments(m, a, b), 0.0) / m[0, 0])
            out.append({**{kk: row[kk] for kk in keys}, "n_train": int(m[0, 0]), "intercept": a, "coefs": b.tolist(), "rmse": rmse})
        return pd.DataFrame(out, columns=schema.fieldNames())

    # By group, so that a task never holds more than one of the matrices.
    return mom.groupBy(*keys).applyInPandas(solve, schema)


def predict(rows: DataFrame, fits: DataFrame, keys: Sequence[str], features: Sequence[str], out: str = "prediction") -> DataFrame:
    """Rows joined to their group's fit, plus intercept + coefs . x (NULL x as 0)."""
    keys = list(keys)
    x = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features])
    j = join_parameters(rows, fits.select(*keys, "intercept", "coefs"), keys, len(features))
    dot = F.aggregate(F.zip_with("coefs", x, lambda c, v: c * v), F.lit(0.0), lambda acc, t: acc + t)
    return j.withColumn(out, F.col("intercept") + dot).drop("intercept", "coefs")


# ---------------------------------------------------------------------------
# Preprocessing fitted on training rows
# ---------------------------------------------------------------------------


WIDE_ROWS = 2_000_000  # largest group whose percentiles are taken for all features in one aggregation


def fit_preprocess(train: DataFrame, keys: Sequence[str], features: Sequence[str], wide_rows: int = WIDE_ROWS, scaling: str = "robust") -> DataFrame:
    """Per (keys, feature): mean, sample deviation, centre and spread (both spreads 0 -> 1) of the finite raw training values.

    Centre and spread are median and IQR for ``robust`` scaling, mean and
    population deviation for ``standard``, minimum and range for ``minmax``,
    and 0 and 1 for ``none``.

    Up to ``wide_rows`` rows a group, a task may hold its values and one pass
    gives everything; beyond that quantiles are found by counting. Both are exact.
    """
    keys = list(keys)
    fix = lambda c: F.when(F.col(c) == 0, F.lit(1.0)).otherwise(F.col(c))
    finite = train.select(*keys, *[F.when(is_finite(F.col(f).cast("double")), F.col(f).cast("double")).alias(f) for f in features])
    quartiles = [0.25, 0.5, 0.75]
    robust = scaling == "robust"
    held = robust and (train.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0) <= wide_rows
    measures = {
        "robust": {"q": lambda c: F.percentile(c, F.array(*map(F.lit, quartiles)))} if held else {},
        "standard": {"center": F.avg, "spread": F.stddev_pop},
        "minmax": {"center": F.min, "spread": lambda c: F.max(c) - F.min(c)},
        "none": {"center": lambda c: F.max(F.lit(0.0)), "spread": lambda c: F.max(F.lit(1.0))},
    }
    if scaling not in measures:
        raise ValueError(f"unknown scaling {scaling!r}")
    measures = {"mean": F.avg, "std": F.stddev_samp, **measures[scaling]}
    sums = [m(f).alias(f"_{name}{i}") for i, f in enumerate(features) for name, m in measures.items()]
    each = [F.struct(F.lit(f).alias("feature"), *[F.col(f"_{name}{i}").alias(name) for name in measures]) for i, f in enumerate(features)]
    stats = finite.groupBy(*keys).agg(*sums).select(*keys, F.explode(F.array(*each)).alias("_f")).select(*keys, "_f.*")
    if robust and not held:
        q = quantile_table(finite, keys, features, quartiles).select(*keys, F.col("column").alias("feature"), "q")
        stats = stats.join(q, [*keys, "feature"], "left")
    if robust:
        stats = stats.withColumns({"center": F.col("q")[1], "spread": F.col("q")[2] - F.col("q")[0]})
    return stats.select(*keys, "feature", "mean", fix("std").alias("std"), "center", fix("spread").alias("spread"))


def apply_preprocess(rows: DataFrame, stats: DataFrame, keys: Sequence[str], features: Sequence[str], part: str = "split", outlier_std: float = 5.0, fill: str = "ffill") -> DataFrame:
    """Fill along the rows of each (keys, part), zero what is still missing, clip and scale by ``stats``.

    ``fill`` is a method of ``prepare.fill_columns``.
    """
    from panelcast.operators.prepare import fill_columns

    keys = list(keys)
    filled = fill_columns(rows, [*keys, part], features, fill)
    wide = stats.groupBy(*keys).agg(
        *[F.max(F.when(F.col("feature") == f, F.struct("mean", "std", "center", "spread"))).alias(f"_st_{i}") for i, f in enumerate(features)]
    )
    j = filled.join(wide, keys, "left")
    out = []
    for i, f in enumerate(features):
        st = F.col(f"_st_{i}")
        # The features carry NULL, never NaN or infinity, so after the fill the
        # value is finite; least/greatest skip a NULL bound (no clipping then).
        x = F.coalesce(F.col(f), F.lit(0.0))
        if outlier_std > 0:
            x = F.least(F.greatest(x, st["mean"] - outlier_std * st["std"]), st["mean"] + outlier_std * st["std"])
        x = (x - F.coalesce(st["center"], F.lit(0.0))) / F.coalesce(st["spread"], F.lit(1.0))
        out.append(x.alias(f))
    keep = [c for c in rows.columns if c not in features]
    return j.select(*keep, *out)


# ---------------------------------------------------------------------------
# Split metrics
# ---------------------------------------------------------------------------


def with_step(rows: DataFrame, keys: Sequence[str], part: str | None = None) -> DataFrame:
    """Add prev_p and prev_y from the previous row (by idx) of the same group and part."""
    keys = list(keys)
    gk = [*keys, part] if part else keys

    def fn(f, lay):
        W = L.WindowCols(lay)
        pp, py = W.lag(F.col("p")), W.lag(F.col("y"))
        pi = W.lag(F.col(L.IDX))
        f = W.apply(f)
        adj = pi == F.col(L.IDX) - 1
        return L.WindowCols.drop(f.select("*", F.when(adj, pp).alias("prev_p"), F.when(adj, py).alias("prev_y")))

    return L.windowed(rows, gk, fn, behind=1)


def split_metrics(rows: DataFrame, keys: Sequence[str], part: str) -> DataFrame:
    """Metrics per (keys, part) over rows with p, y, idx; steps only between adjacent rows of the same part."""
    stepped = with_step(rows, keys, part)
    return error_metrics(stepped, [*keys, part])


# ---------------------------------------------------------------------------
# Cross-validation over bounds tables
# ---------------------------------------------------------------------------


def cross_validate(rows: DataFrame, bounds: DataFrame, keys: Sequence[str], features: Sequence[str], alpha: float = 1.0, test_role: str = "test") -> DataFrame:
    """Per (keys, fold): ridge fitted on train rows, scored on test rows; plus a summary row (fold -1).

    ``rows`` has keys, idx, features and label; ``bounds`` has keys, fold,
    role and lo, hi. Summary: mean rmse, r2, directional accuracy over folds
    and the population deviation of fold rmse.
    """
    keys = list(keys)
    fk = [*keys, "fold"]
    training = fold_moments(rows, bounds.where("role = 'train'"), keys, features)
    fits = cut_lineage(solve_ridge(training, fk, len(features), alpha, min_rows=1))
    tests = bounds.where(F.col("role") == test_role).select(*fk, "lo", "hi")
    held = (F.col(L.IDX) >= F.col("lo")) & (F.col(L.IDX) < F.col("hi"))
    test = join_parameters(rows, tests, keys, 3).filter(held)
    scored = predict(test, fits, fk, features, "p").withColumnRenamed("label", "y")
    m = error_metrics(with_step(scored.select(*fk, L.IDX, "p", "y"), fk), fk)
    ntr = fits.select(*fk, "n_train")
    folds = cut_lineage(m.join(ntr, fk).select(
        *keys, F.col("fold").cast("int"), F.col("n_train").cast("long"), F.col("n").cast("long").alias("n_test"),
        "rmse", "mae", "r2", "directional_accuracy", F.lit(None).cast("double").alias("rmse_std"),
    ))
    summ = folds.groupBy(*keys).agg(
        F.avg("rmse").alias("rmse"), F.avg("r2").alias("r2"), F.avg("directional_accuracy").alias("directional_accuracy"), F.stddev_pop("rmse").alias("rmse_std")
    ).select(
        *keys, F.lit(-1).alias("fold"), F.lit(None).cast("long").alias("n_train"), F.lit(None).cast("long").alias("n_test"),
        "rmse", F.lit(None).cast("double").alias("mae"), "r2", "directional_accuracy", "rmse_std",
    )
    return folds.unionByName(summ)


def log_uniform(low: float, high: float):
    """A parameter drawn evenly on a logarithmic scale."""
    return lambda random: float(np.exp(random.uniform(math.log(low), math.log(high))))


def whole_number(low: int, high: int):
    """A parameter that is a whole number from ``low`` to ``high``, both included."""
    return lambda random: int(random.integers(low, high + 1))


def one_of(*options: str):
    """A parameter that is one of some names."""
    return lambda random: options[int(random.integers(len(options)))]


def search_ridge(rows: DataFrame, keys: Sequence[str], feature_sets: dict[str, Sequence[str]], space: dict | None = None, trials: int = 20, folds: int = 5, seed: int = 42, sizes: DataFrame | None = None) -> DataFrame:
    """Random search over a ridge model's penalty, its features and how far back it learns.

    Every series is cut into ``folds`` + 1 pieces of equal length. A trial
    learns from the last ``memory`` pieces before a piece and forecasts that
    one, for every piece but the first. ``space`` may replace how ``alpha``,
    ``memory`` or ``features``, a name in ``feature_sets``, are drawn.

    Returns one row per (keys, trial): the drawn parameters, ``mean_rmse`` over
    the folds, their number, and ``best`` (lowest error, earliest trial on
    ties). Rows are read once, for the sums of each piece; all trials of a
    series are fitted and scored from its few sums. ``sizes`` (keys, n) has the
    rows of each series, if they are known without reading ``rows``.
    """
    from panelcast.operators.splits import series_sizes, tuning_bounds

    keys, random = list(keys), np.random.default_rng(seed)
    space = {"alpha": log_uniform(1e-3, 1e3), "memory": whole_number(1, folds), "features": one_of(*feature_sets), **(space or {})}
    drawn = [{name: draw(random) for name, draw in space.items()} for _ in range(trials)]
    features = list(dict.fromkeys(f for names in feature_sets.values() for f in names))
    k = len(features)
    cells = {name: [0, *(1 + features.index(f) for f in names), k + 1] for name, names in feature_sets.items()}

    # The first fold's training rows and the validation rows of every fold are the pieces.
    bounds = tuning_bounds(series_sizes(rows, keys) if sizes is None else sizes, keys, folds).where("fold = 0 or role = 'validation'")
    pieces = fold_moments(rows, bounds.withColumn("fold", F.when(F.col("role") == "train", 0).otherwise(F.col("fold") + 1)), keys, features)
    schema = T.StructType([f for f in pieces.schema.fields if f.name in keys]).add("trial", "integer").add("alpha", "double").add("memory", "integer")
    schema = schema.add("features", "string").add("mean_rmse", "double").add("folds", "long")

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        sums = {int(f): np.asarray(m, float).reshape(k + 2, k + 2) for f, m in zip(pdf["fold"], pdf["_zz"])}
        out = []
        for trial, p in enumerate(drawn):
            used, errors = np.ix_(cells[p["features"]], cells[p["features"]]), []
            for piece in range(1, folds + 1):
                known = [sums[i][used] for i in range(max(0, piece - p["memory"]), piece) if i in sums]
                if known and piece in sums:
                    own = sums[piece][used]
                    errors.append(math.sqrt(max(sse_from_moments(own, *ridge_from_moments(sum(known), p["alpha"])), 0.0) / own[0, 0]))
            if errors:
                out.append([*pdf[keys].iloc[0], trial, p["alpha"], p["memory"], p["features"], float(np.mean(errors)), len(errors)])
        return pd.DataFrame(out, columns=schema.fieldNames())

    history = pieces.groupBy(*keys).applyInPandas(score, schema)
    return history.withColumn("best", F.row_number().over(Window.partitionBy(*keys).orderBy("mean_rmse", "trial")) == 1)
