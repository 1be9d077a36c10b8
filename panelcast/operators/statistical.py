"""Rolling statistical features of one-bar returns (44 columns).

``r = close / previous close - 1`` (NULL on a series' first bar and after a
zero close). Every statistic covers the current and the previous ``w - 1``
values of ``r`` and is NULL unless all ``w`` values are present.

Moments and ratios are JVM window aggregates on the block layout (one
look-back copy of 100 rows per block). Statistics that need the window's values
as a whole (quantiles, VaR/CVaR, approximate entropy, binned Shannon entropy,
the Hurst estimate, autocorrelations) run in one Arrow-batched function over
the window arrays, vectorised across rows with NumPy; only
the requested statistics are computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.numeric import EPS, div
from panelcast.plans import layout as L

WINDOWS = (10, 20, 50, 100)

FEATURES = (
    "rolling_moments",
    "rolling_shape",
    "rolling_autocorr",
    "rolling_iqr",
    "tail_ratio",
    "rolling_var_cvar",
    "positive_ratio",
    "approx_entropy",
    "shannon_entropy",
    "hurst",
    "variance_ratio",
    "trend_r2",
    "vol_of_vol",
)


def feature_columns(name: str, windows: Sequence[int] = WINDOWS) -> list[str]:
    if name == "rolling_moments":
        return [c for w in windows for c in (f"return_mean_{w}", f"return_std_{w}", f"return_cv_{w}")]
    if name == "rolling_shape":
        return [c for w in windows for c in (f"return_skew_{w}", f"return_kurt_{w}")]
    fixed = {
        "rolling_autocorr": ["autocorr_lag1_50", "autocorr_lag5_50", "autocorr_lag10_50", "pacf_diff_1_5"],
        "rolling_iqr": ["iqr_20", "iqr_50"],
        "tail_ratio": ["tail_ratio_20", "tail_ratio_50"],
        "rolling_var_cvar": ["var_5pct_20", "cvar_5pct_20", "var_5pct_50", "cvar_5pct_50"],
        "positive_ratio": ["pos_ratio_20", "pos_ratio_50"],
        "approx_entropy": ["approx_entropy_20", "approx_entropy_50"],
        "shannon_entropy": ["shannon_entropy_20", "shannon_entropy_50"],
        "hurst": ["hurst_50"],
        "variance_ratio": ["variance_ratio_5_20", "variance_ratio_10_50"],
        "trend_r2": ["trend_r2_20", "trend_r2_50"],
        "vol_of_vol": ["vol_of_vol_50"],
    }
    return list(fixed[name])


def statistical_columns(features: Iterable[str] = FEATURES, windows: Sequence[int] = WINDOWS) -> list[str]:
    return [c for f in features for c in feature_columns(f, windows)]


# ---------------------------------------------------------------------------
# Window-array statistics, vectorised over a batch of rows
# ---------------------------------------------------------------------------


def _approx_entropy(x: np.ndarray) -> np.ndarray:
    """|phi_2 - phi_3| for each row of x (rows x w), tolerance 0.2 * population deviation.

    Two runs of length m are as far apart as the farthest of their m pairs of
    values. All pairs with the same distance in time are compared at once, for
    as many rows as the processor's cache holds, and count for both orders.
    """
    n, w = x.shape
    tol = 0.2 * x.std(axis=1)
    out = np.empty(n)
    step = 512
    near = lambda d, t: np.add.reduce(d <= t, axis=0, dtype=np.int64) if w > 255 else np.add.reduce((d <= t).view(np.uint8), axis=0, dtype=np.uint8)
    for s in range(0, n, step):
        xs, t = np.ascontiguousarray(x[s : s + step].T), tol[s : s + step]
        c2, c3 = np.zeros(len(t), np.int64), np.zeros(len(t), np.int64)
        for k in range(1, w - 1):
            d = np.abs(xs[k:] - xs[:-k])
            d2 = np.maximum(d[:-1], d[1:])
            c2 += near(d2, t)
            c3 += near(np.maximum(d2[:-1], d[2:]), t)
        phi2 = np.log((w - 1 + 2 * c2) / (w - 1) + EPS)
        phi3 = np.log((w - 2 + 2 * c3) / (w - 2) + EPS)
        out[s : s + step] = np.abs(phi2 - phi3)
    return np.where(tol == 0, 0.0, out)


def _shannon_entropy(x: np.ndarray, bins: int = 10) -> np.ndarray:
    """Entropy in bits of a 10-bin equal-width histogram from each row's min to max."""
    n, w = x.shape
    lo = x.min(axis=1)
    hi = x.max(axis=1)
    span = hi - lo
    safe = np.where(span > 0, span, 1.0)
    idx = np.floor((x - lo[:, None]) * (bins / safe)[:, None]).astype(np.int64)
    idx = np.clip(idx, 0, bins - 1)
    # Align with edges lo + k * span / bins, each bin closed on the left.
    step = (safe / bins)[:, None]
    idx = np.where(x < lo[:, None] + idx * step, idx - 1, idx)
    idx = np.where((x >= lo[:, None] + (idx + 1) * step) & (idx < bins - 1), idx + 1, idx)
    idx = np.clip(idx, 0, bins - 1)
    flat = (np.arange(n)[:, None] * bins + idx).ravel()
    counts = np.bincount(flat, minlength=n * bins).reshape(n, bins)
    f = counts / w
    with np.errstate(divide="ignore", invalid="ignore"):
        ent = -np.where(f > 0, f * np.log2(np.where(f > 0, f, 1.0)), 0.0).sum(axis=1)
    return np.where(span > 0, ent, 0.0) + 0.0


def _hurst(x: np.ndarray) -> np.ndarray:
    """Rescaled-range estimate ln(R/s + eps)/ln(w); 0.5 where s = 0."""
    n, w = x.shape
    path = np.cumsum(x - x.mean(axis=1, keepdims=True), axis=1)
    rng = path.max(axis=1) - path.min(axis=1)
    s = x.std(axis=1, ddof=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        h = np.log(rng / np.where(s > 0, s, 1.0) + EPS) / math.log(w)
    return np.where(s > 0, h, 0.5)


def _quantile_stats(x: np.ndarray) -> dict[str, np.ndarray]:
    """Linear-interpolation quantiles of each row: IQR, tail ratio, 5% VaR and CVaR."""
    n, w = x.shape
    srt = np.sort(x, axis=1)

    def q(p: float) -> np.ndarray:
        pos = p * (w - 1)
        lo = int(math.floor(pos))
        hi = min(lo + 1, w - 1)
        return srt[:, lo] + (pos - lo) * (srt[:, hi] - srt[:, lo])

    q05, q25, q75, q95 = q(0.05), q(0.25), q(0.75), q(0.95)
    tail = x <= q05[:, None]
    cvar = (x * tail).sum(axis=1) / tail.sum(axis=1)
    return {"iqr": q75 - q25, "tail_ratio": np.abs(q95) / (np.abs(q05) + EPS), "var_5pct": q05, "cvar_5pct": cvar}


# Output fields of the window-array function: (name, family, window).
ARRAY_FIELDS = [
    *[(f"return_{k}_{w}", "rolling_shape", w) for w in WINDOWS for k in ("skew", "kurt")],
    ("iqr_20", "rolling_iqr", 20), ("iqr_50", "rolling_iqr", 50),
    ("tail_ratio_20", "tail_ratio", 20), ("tail_ratio_50", "tail_ratio", 50),
    ("var_5pct_20", "rolling_var_cvar", 20), ("cvar_5pct_20", "rolling_var_cvar", 20),
    ("var_5pct_50", "rolling_var_cvar", 50), ("cvar_5pct_50", "rolling_var_cvar", 50),
    ("approx_entropy_20", "approx_entropy", 20), ("approx_entropy_50", "approx_entropy", 50),
    ("shannon_entropy_20", "shannon_entropy", 20), ("shannon_entropy_50", "shannon_entropy", 50),
    ("hurst_50", "hurst", 50),
    *[(f"autocorr_lag{k}_50", "rolling_autocorr", 50) for k in (1, 5, 10)],
]
ARRAY_FAMILIES = {f for _, f, _ in ARRAY_FIELDS}


def _shape(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bias-corrected skewness and excess kurtosis of each row (0 and -3 for constant rows)."""
    n = x.shape[1]
    d = x - x.mean(axis=1, keepdims=True)
    m2 = (d * d).mean(axis=1)
    m3 = (d * d * d).mean(axis=1)
    m4 = (d * d * d * d).mean(axis=1)
    const = x.max(axis=1) == x.min(axis=1)
    safe = np.where(const, 1.0, m2)
    g1 = m3 / safe**1.5
    g2 = m4 / (safe * safe) - 3.0
    skew = g1 * math.sqrt(n * (n - 1)) / (n - 2) if n > 2 else np.full(len(x), np.nan)
    kurt = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)) if n > 3 else np.full(len(x), np.nan)
    return np.where(const, 0.0, skew), np.where(const, -3.0, kurt)


def _autocorrelation(x: np.ndarray, k: int) -> np.ndarray:
    """Correlation of each row's values with those k places before; NaN if either side is constant."""
    a, b = x[:, k:], x[:, :-k]
    varies = (a.max(axis=1) > a.min(axis=1)) & (b.max(axis=1) > b.min(axis=1))
    a, b = (v - v.mean(axis=1, keepdims=True) for v in (a, b))
    with np.errstate(all="ignore"):
        found = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    return np.where(varies & np.isfinite(found), found, np.nan)


def _windows(series: pd.Series, width: int) -> np.ndarray:
    """Window arrays (NULL values as NaN, oldest first) left-padded with NaN to ``width`` columns."""
    out = np.full((len(series), width), np.nan)
    vals = series.to_numpy()
    lens = np.fromiter((0 if a is None else len(a) for a in vals), dtype=np.int64, count=len(vals))
    full = lens == width
    if full.any():
        out[full] = np.stack(vals[full]).astype(float)
    for i in np.where((lens > 0) & ~full)[0]:
        a = np.asarray(vals[i], dtype=float)
        out[i, width - len(a):] = a
    return out


def array_stats_udf(families: set[str], width: int):
    """An Arrow function of the trailing window arrays returning the requested statistics.

    The input holds up to ``width`` trailing returns (NULL as NaN); a
    statistic over w rows uses the last w and is NULL unless all w are present.
    """
    fields = [(n, f, w) for n, f, w in ARRAY_FIELDS if f in families]
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n, _, _ in fields])
    windows = sorted({w for _, _, w in fields})

    def compute(arrays: pd.Series) -> pd.DataFrame:
        n = len(arrays)
        out = {name: np.full(n, np.nan) for name, _, _ in fields}
        mat = _windows(arrays, width)
        for w in windows:
            want = {f for _, f, ww in fields if ww == w}
            sub = mat[:, width - w :]
            ok = ~np.isnan(sub).any(axis=1)
            if not ok.any():
                continue
            m = sub[ok]
            vals: dict[str, np.ndarray] = {}
            if "rolling_shape" in want:
                vals[f"return_skew_{w}"], vals[f"return_kurt_{w}"] = _shape(m)
            if want & {"rolling_iqr", "tail_ratio", "rolling_var_cvar"}:
                for k, v in _quantile_stats(m).items():
                    vals[f"{k}_{w}"] = v
            if "approx_entropy" in want:
                vals[f"approx_entropy_{w}"] = _approx_entropy(m)
            if "shannon_entropy" in want:
                vals[f"shannon_entropy_{w}"] = _shannon_entropy(m)
            if "hurst" in want:
                vals[f"hurst_{w}"] = _hurst(m)
            if "rolling_autocorr" in want:
                for k in (1, 5, 10):
                    vals[f"autocorr_lag{k}_{w}"] = _autocorrelation(m, k)
            for name, _, ww in fields:
                if ww == w and name in vals:
                    out[name][ok] = vals[name]
        return pd.DataFrame(out, columns=[f[0] for f in fields])

    return F.pandas_udf(compute, schema), [f[0] for f in fields]


# ---------------------------------------------------------------------------
# The job
# ---------------------------------------------------------------------------


def _window_stage(df: DataFrame, lay: L.Layout, feats: set[str], windows: Sequence[int]) -> DataFrame:
    c = F.col("close")
    orig = list(df.columns)
    W = L.WindowCols(lay)
    prev = W.lag(c)
    df = W.apply(df)
    df = df.withColumn("_r", div(c, prev) - 1)
    r = F.col("_r")

    out: dict[str, Column] = {}
    if "rolling_moments" in feats:
        for w in windows:
            m, s_ = W.full(F.avg(r), r, w), W.full(F.stddev_samp(r), r, w)
            out[f"return_mean_{w}"] = m
            out[f"return_std_{w}"] = s_
            out[f"return_cv_{w}"] = div(s_, F.abs(m) + EPS)
    if "positive_ratio" in feats:
        for w in (20, 50):
            out[f"pos_ratio_{w}"] = W.full(F.avg((r > 0).cast("double")), r, w)
    array_feats = feats & ARRAY_FAMILIES
    if array_feats:
        width = max(w for _, f, w in ARRAY_FIELDS if f in array_feats and (f != "rolling_shape" or w in windows))
        udf, arr_names = array_stats_udf(array_feats, width)
        arrs = udf(W.over(F.collect_list(F.coalesce(r, F.lit(float("nan")))), width))
    if "variance_ratio" in feats:
        for s_, l_ in ((5, 20), (10, 50)):
            vs, vl = W.full(F.var_samp(r), r, s_), W.full(F.var_samp(r), r, l_)
            out[f"variance_ratio_{s_}_{l_}"] = div(div(vl, F.lit(l_ / s_)), vs + EPS)
    if "trend_r2" in feats:
        pos = F.col(L.IDX).cast("double")
        for w in (20, 50):
            cov = W.over(F.covar_samp(c, pos), w)
            vc, vp = W.over(F.var_samp(c), w), W.over(F.var_samp(pos), w)
            r2 = F.when(vc == 0, F.lit(0.0)).otherwise(div(cov * cov, vc * vp))
            out[f"trend_r2_{w}"] = F.when(F.col(L.IDX) >= w - 1, r2)
    if "vol_of_vol" in feats:
        out["_s20"] = W.full(F.stddev_samp(r), r, 20)
    df = W.apply(df)
    if array_feats:
        # Evaluate the Arrow function once and read its fields.
        df = df.withColumn("_arr", arrs)
        for n in arr_names:
            out[n] = F.col("_arr")[n]
    if "rolling_autocorr" in feats:
        out["pacf_diff_1_5"] = F.col("_arr.autocorr_lag1_50") - F.col("_arr.autocorr_lag5_50")
    df = df.select("*", *[e.alias(n) for n, e in out.items()])
    if "vol_of_vol" in feats:
        s20 = F.col("_s20")
        vov = W.full(F.stddev_samp(s20), s20, 50)
        df = W.apply(df).withColumn("vol_of_vol_50", vov)
    cols = statistical_columns([f for f in FEATURES if f in feats], windows)
    keep = [x for x in orig if x not in cols]
    return df.select(*keep, *cols)


def statistical_features(
    bars: DataFrame,
    features: Iterable[str] = FEATURES,
    keys: Sequence[str] = ("symbol",),
    windows: Sequence[int] = WINDOWS,
    block_rows: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bars with ``idx`` -> keys, ts, ``keep`` columns and the chosen statistics."""
    feats = set(features)
    unknown = feats - set(FEATURES)
    if unknown:
        raise ValueError(f"unknown statistic(s): {sorted(unknown)}")
    keys = list(keys)
    base = [*keys, "ts", L.IDX, "close"]
    df = bars.select(*base, *[k for k in keep if k not in base])
    halo = max(max(windows) if "rolling_moments" in feats or "rolling_shape" in feats else 0, 70, 51)
    df = L.windowed(df, keys, lambda f, lay: _window_stage(f, lay, feats, windows), behind=halo, block_rows=block_rows)
    return df.select(*keys, "ts", *keep, *statistical_columns([f for f in FEATURES if f in feats], windows))
