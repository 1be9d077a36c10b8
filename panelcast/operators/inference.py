"""Hypothesis tests as grouped jobs over every series.

Spark reduces each series to sufficient statistics with combinable
aggregates (counts, sums, moments, co-moments); the statistic and its
p-value are then computed on the one row per series, in the JVM, with the
distribution functions of commons-math3 that ship with Spark. Significant
means ``p_value < alpha``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.numeric import EPS, div, normal_cdf, normal_two_sided_p, student_t_cdf
from panelcast.plans import layout as L
from panelcast.session import cut_lineage

ALPHA = 0.05


def paired_t_test(pairs: DataFrame, keys: Sequence[str], a: str, b: str, alternative: str = "less", alpha: float = ALPHA) -> DataFrame:
    """t-test of the mean of d = a - b on n - 1 degrees of freedom; groups with n < 2 or sd(d) = 0 give no row."""
    keys = list(keys)
    d = F.col(a) - F.col(b)
    s = pairs.groupBy(*keys).agg(F.count(d).alias("n"), F.avg(d).alias("_m"), F.stddev_samp(d).alias("_sd"))
    s = s.filter((F.col("n") >= 2) & (F.col("_sd") > 0))
    t = F.col("_m") / (F.col("_sd") / F.sqrt(F.col("n").cast("double")))
    df = F.col("n") - 1
    if alternative == "less":
        p = student_t_cdf(t, df)
    elif alternative == "greater":
        p = F.lit(1.0) - student_t_cdf(t, df)
    else:
        p = F.lit(2.0) * student_t_cdf(-F.abs(t), df)
    s = s.select(*keys, "n", t.alias("statistic"), p.alias("p_value"))
    return s.withColumn("significant", F.col("p_value") < alpha)


def diebold_mariano(pairs: DataFrame, keys: Sequence[str], ea: str, eb: str, horizon: int = 1, alpha: float = ALPHA) -> DataFrame:
    """Diebold-Mariano statistic of d = ea^2 - eb^2 with 1e-10 inside the root; two-sided normal p-value.

    For ``horizon > 1`` the autocovariances of d up to lag h-1 enter with
    weights (1 - k/h); they need the rows in ts order (``idx``).
    """
    keys = list(keys)
    d = F.col(ea) ** 2 - F.col(eb) ** 2
    base = pairs.select(*keys, *([L.IDX] if L.IDX in pairs.columns else []), d.alias("_d"))
    s = base.groupBy(*keys).agg(F.count("_d").alias("n"), F.avg("_d").alias("_m"), F.var_samp("_d").alias("_v"))
    v = F.col("_v")
    if horizon > 1:
        cen = base.join(s.select(*keys, "_m"), keys).withColumn("_c", F.col("_d") - F.col("_m"))

        def lagged(f, lay):
            W = L.WindowCols(lay)
            lags = {k: W.lag(F.col("_c"), k) for k in range(1, horizon)}
            f = W.apply(f)
            return L.WindowCols.drop(f.select("*", *[(F.col("_c") * e).alias(f"_g{k}") for k, e in lags.items()]))

        g = L.windowed(cen, keys, lagged, behind=horizon - 1)
        gs = g.groupBy(*keys).agg(*[F.sum(f"_g{k}").alias(f"_g{k}") for k in range(1, horizon)])
        s = s.join(gs, keys)
        for k in range(1, horizon):
            v = v + 2.0 * (1.0 - k / horizon) * F.col(f"_g{k}") / (F.col("n") - k)
    s = s.filter(F.col("n") >= 2)
    stat = F.col("_m") / F.sqrt(v / F.col("n") + EPS)
    out = s.select(*keys, "n", stat.alias("statistic"))
    out = out.withColumn("p_value", normal_two_sided_p(F.col("statistic")))
    return out.withColumn("significant", F.col("p_value") < alpha)


def sharpe_test(returns: DataFrame, keys: Sequence[str], value: str = "r", periods: int = 252, benchmark: float = 0.0, alpha: float = ALPHA) -> DataFrame:
    """sr = sqrt(P) mean/(sd + 1e-10); se = sqrt(P (1 + 2 rho^2)/n), rho the lag-1 autocorrelation; z test.

    ``returns`` carries ``prev_<value>``: the previous non-NULL value of the series.
    """
    keys = list(keys)
    x = F.col(value)
    px = F.col(f"prev_{value}")
    s = returns.filter(x.isNotNull()).groupBy(*keys).agg(
        F.count(x).alias("n"),
        F.avg(x).alias("_m"),
        F.stddev_samp(x).alias("_sd"),
        F.covar_samp(x, px).alias("_cov"),
        F.stddev_samp(F.when(px.isNotNull(), x)).alias("_s1"),
        F.stddev_samp(px).alias("_s2"),
    ).filter(F.col("n") >= 3)
    sr = math.sqrt(periods) * F.col("_m") / (F.col("_sd") + EPS)
    rho = F.coalesce(div(F.col("_cov"), F.col("_s1") * F.col("_s2")), F.lit(0.0))
    se = F.sqrt(periods * (1.0 + 2.0 * rho * rho) / F.col("n"))
    out = s.select(*keys, "n", sr.alias("sharpe"), ((sr - benchmark) / (se + EPS)).alias("statistic"))
    out = out.withColumn("p_value", normal_two_sided_p(F.col("statistic")))
    return out.withColumn("significant", F.col("p_value") < alpha)


def jarque_bera(returns: DataFrame, keys: Sequence[str], value: str = "r", alpha: float = ALPHA) -> DataFrame:
    """JB = n/6 (S^2 + K^2/4) on population skewness and excess kurtosis; p = exp(-JB/2)."""
    keys = list(keys)
    x = F.col(value)
    s = returns.groupBy(*keys).agg(
        F.count(x).alias("n"), F.skewness(x).alias("_s"), F.kurtosis(x).alias("_k"), F.max(x).alias("_hi"), F.min(x).alias("_lo")
    ).filter((F.col("n") >= 3) & (F.col("_hi") > F.col("_lo")))
    jb = F.col("n") / 6.0 * (F.col("_s") ** 2 + F.col("_k") ** 2 / 4.0)
    out = s.select(*keys, "n", jb.alias("statistic"), F.exp(-jb / 2.0).alias("p_value"))
    return out.withColumn("significant", F.col("p_value") < alpha)


# ---------------------------------------------------------------------------
# Augmented Dickey-Fuller
# ---------------------------------------------------------------------------


def adf_pvalue(stat):
    """MacKinnon's approximate p-value for the constant-only ADF statistic."""
    s = F.col(stat) if isinstance(stat, str) else stat
    small = normal_cdf(F.lit(2.1659) + 1.4412 * s + 0.038269 * s * s)
    large = normal_cdf(F.lit(1.7339) + 0.93202 * s - 0.12745 * s * s - 0.010368 * s * s * s)
    p = F.when(s <= -1.61, small).otherwise(large)
    return F.when(s < -18.83, F.lit(0.0)).when(s > 2.74, F.lit(1.0)).otherwise(p)


def max_adf_lag(n: int) -> int:
    return int(math.ceil(12.0 * (n / 100.0) ** 0.25))


CELLS_HELD = 2_000_000  # a task passes on its sums once the matrices of its groups have so many cells
CELLS = 16


def summed_products(rows: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Per group, the summed outer products of ``z``, an array of ``width`` numbers.

    The cells of a matrix are in rows of 16: keys, ``_i`` and ``_c0`` to
    ``_c15``. Tasks multiply their own rows; Spark adds the cells up, before
    and after the shuffle.
    """
    keys = list(keys)
    cells = [f"_c{j}" for j in range(CELLS)]
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields, T.StructField("_i", T.IntegerType()), *(T.StructField(c, T.DoubleType()) for c in cells)])
    height = -(-width * width // CELLS)

    def table(sums: dict) -> pd.DataFrame:
        flat = np.zeros((len(sums), height * CELLS))
        flat[:, : width * width] = [m.ravel() for m in sums.values()]
        out = pd.DataFrame(flat.reshape(-1, CELLS), columns=cells)
        for j, k in enumerate(keys):
            out[k] = [group[j] for group in sums for _ in range(height)]
        out["_i"] = np.tile(np.arange(height, dtype=np.int32), len(sums))
        return out[schema.fieldNames()]

    def multiply(batches):
        sums: dict = {}
        for pdf in batches:
            if not len(pdf):
                continue
            z = np.stack(pdf["z"].to_numpy())
            for group, own in pdf.groupby(keys, sort=False, dropna=False).indices.items():
                part = z[own]
                group = group if isinstance(group, tuple) else (group,)
                sums[group] = sums.get(group, 0) + part.T @ part
            if len(sums) * width * width >= CELLS_HELD:
                yield table(sums)
                sums = {}
        if sums:
            yield table(sums)

    parts = rows.select(*keys, "z").mapInPandas(multiply, schema)
    return parts.groupBy(*keys, "_i").agg(*[F.sum(c).alias(c) for c in cells])


def as_matrices(products: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """keys and ``_zz``, the ``width`` x ``width`` cells of each group's matrix, row after row."""
    rows = F.array_sort(F.collect_list(F.struct("_i", F.array(*[f"_c{j}" for j in range(CELLS)]).alias("cells"))))
    cells = F.flatten(F.transform(rows, lambda r: r["cells"]))
    return products.groupBy(*keys).agg(F.slice(cells, 1, width * width).alias("_zz"))


def adf_test(series: DataFrame, keys: Sequence[str], value: str, alpha: float = ALPHA) -> DataFrame:
    """ADF test per series: lag chosen by AIC on a common sample, refit, t-value of the level's coefficient.

    ``series`` has keys, ``idx`` (dense 0-based positions) and the value.
    Regresses dx_t on a constant, x_(t-1) and dx_(t-1..t-k). The lag
    columns come from the block layout; the cross-product matrices are summed
    per task and merged per series, so no series is gathered in one place.
    """
    keys = list(keys)
    sizes = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    n_max = sizes.agg(F.max("_n")).first()[0] or 0
    kmax = max_adf_lag(int(n_max))
    x = F.col(value)

    def lags(f, lay):
        W = L.WindowCols(lay)
        prev = W.lag(x)
        f = W.apply(f)
        f = f.withColumn("_x1", prev).withColumn("_dx", x - prev)
        dlags = W.add(F.collect_list(F.coalesce(F.col("_dx"), F.lit(float("nan")))).over(lay.between(-kmax, -1)))
        f = W.apply(f)
        return L.WindowCols.drop(f.withColumn("_dl", F.reverse(dlags)))

    lagged = L.windowed(series.select(*keys, L.IDX, value), keys, lags, behind=kmax + 1)
    lagged = cut_lineage(lagged).join(sizes, keys).withColumn("_K", F.ceil(F.lit(12.0) * F.pow(F.col("_n") / 100.0, 0.25)).cast("int"))
    width = kmax + 3

    def design(k_col):
        # z = [1, x_(t-1), dx_(t-1..t-kmax) (NaN-free, zero beyond the series' own lags), dx_t]
        dl = F.transform(F.col("_dl"), lambda v, i: F.when(i < k_col, v).otherwise(F.lit(0.0)))
        pad = F.array_repeat(F.lit(0.0), F.greatest(F.lit(kmax) - F.size(dl), F.lit(0)))
        return F.concat(F.array(F.lit(1.0), F.col("_x1")), F.concat(dl, pad), F.array(F.col("_dx")))

    common = lagged.filter(F.col(L.IDX) >= F.col("_K") + 1).withColumn("z", design(F.col("_K")))
    zz1 = as_matrices(summed_products(common, keys, width), keys, width).join(sizes, keys)

    key_fields = [f for f in zz1.schema.fields if f.name in keys]
    choose_schema = T.StructType(key_fields + [T.StructField("lag", T.IntegerType())])

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            n = int(row["_n"])
            K = max_adf_lag(n)
            m = np.asarray(row["_zz"], dtype=float).reshape(width, width)
            nobs = m[0, 0]
            best, best_aic = None, None
            for k in range(0, K + 1):
                cols = [0, 1] + [2 + j for j in range(k)]
                p = len(cols)
                if nobs <= p + 1:
                    continue
                xtx = m[np.ix_(cols, cols)]
                xty = m[cols, width - 1]
                try:
                    beta = np.linalg.solve(xtx, xty)
                except np.linalg.LinAlgError:
                    continue
                ssr = m[width - 1, width - 1] - 2 * beta @ xty + beta @ xtx @ beta
                if ssr <= 0:
                    continue
                llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1)
                aic = -2 * llf + 2 * p
                if best_aic is None or aic < best_aic:
                    best, best_aic = k, aic
            if best is not None:
                out.append({**{kk: row[kk] for kk in keys}, "lag": best})
        return pd.DataFrame(out, columns=choose_schema.fieldNames())

    # By group, so that a task never holds more than one of the matrices.
    chosen = cut_lineage(zz1.groupBy(*keys).applyInPandas(choose, choose_schema))
    refit_rows = lagged.join(chosen, keys).filter(F.col(L.IDX) >= F.col("lag") + 1).withColumn("z", design(F.col("lag")))
    zz2 = as_matrices(summed_products(refit_rows, keys, width), keys, width).join(chosen, keys)
    fit_schema = T.StructType(key_fields + [T.StructField("lag", T.IntegerType()), T.StructField("statistic", T.DoubleType())])

    def refit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            k = int(row["lag"])
            m = np.asarray(row["_zz"], dtype=float).reshape(width, width)
            cols = [0, 1] + [2 + j for j in range(k)]
            p = len(cols)
            nobs = m[0, 0]
            if nobs <= p:
                continue
            xtx = m[np.ix_(cols, cols)]
            xty = m[cols, width - 1]
            try:
                inv = np.linalg.inv(xtx)
            except np.linalg.LinAlgError:
                continue
            beta = inv @ xty
            ssr = m[width - 1, width - 1] - 2 * beta @ xty + beta @ xtx @ beta
            sigma2 = ssr / (nobs - p)
            se = math.sqrt(max(sigma2 * inv[1, 1], 0.0))
            if se == 0 or not np.isfinite(se):
                continue
            out.append({**{kk: row[kk] for kk in keys}, "lag": k, "statistic": float(beta[1] / se)})
        return pd.DataFrame(out, columns=fit_schema.fieldNames())

    res = zz2.groupBy(*keys).applyInPandas(refit, fit_schema)
    res = res.withColumn("p_value", adf_pvalue("statistic"))
    return res.withColumn("significant", F.col("p_value") < alpha)
