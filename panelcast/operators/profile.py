"""Profiles and diagnostics of bars, returns and residuals, as grouped jobs.

Everything here is a grouped aggregation (quantiles use the exact,
skew-safe ``exact_quantiles``), a window over bounded frames, or a
deterministic resampling whose draws are hashed from (seed, key, replicate,
step), so results do not depend on partitioning or reruns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.numeric import EPS, div, normal_ppf
from panelcast.functions.quantiles import exact_quantiles
from panelcast.plans import layout as L
from panelcast.plans.trailing import Trailing, ordered
from panelcast.session import stored

BAR_COLUMNS = ("open", "high", "low", "close", "volume")


def describe(bars: DataFrame, keys: Sequence[str] = ("symbol",), columns: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """One row per (key, column): count, mean, std, min, quartiles, max and the key's time span."""
    keys = list(keys)
    span = bars.groupBy(*keys).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    long = bars.select(*keys, F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])).alias("_c"))
    long = long.select(*keys, "_c.column", "_c.v")
    gk = [*keys, "column"]
    stats = long.groupBy(*gk).agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max")
    )
    q = exact_quantiles(long, gk, "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    out = stats.join(q, gk, "left").join(span, keys)
    return out.select(*keys, "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max", "first_ts", "last_ts")


def shape_stats(df: DataFrame, keys: Sequence[str], value: str) -> list:
    """Aggregates for bias-corrected skewness and excess kurtosis (0 for constant values)."""
    x = F.col(value)
    return [F.skewness(x).alias("_g1"), F.kurtosis(x).alias("_g2"), F.max(x).alias("_hi"), F.min(x).alias("_lo")]


def corrected_shape(n_col: str = "n"):
    n = F.col(n_col).cast("double")
    const = F.col("_hi") == F.col("_lo")
    skew = F.when(n < 3, F.lit(None)).when(const, F.lit(0.0)).otherwise(F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n < 4, F.lit(None)).when(const, F.lit(0.0)).otherwise(((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return skew.cast("double"), kurt.cast("double")


def return_profile(returns: DataFrame, keys: Sequence[str] = ("symbol",), value: str = "r") -> DataFrame:
    keys = list(keys)
    x = F.col(value)
    vals = returns.filter(x.isNotNull())
    s = vals.groupBy(*keys).agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), *shape_stats(vals, keys, value))
    q = exact_quantiles(vals, keys, value, [0.05], ["q05"]).drop("n")
    skew, kurt = corrected_shape()
    return s.join(q, keys, "left").select(
        *keys, "n", "mean", "std", skew.alias("skewness"), kurt.alias("kurtosis"), F.col("_lo").alias("min"), F.col("_hi").alias("max"), "q05"
    )


def safe_corr(x, y):
    """Pearson correlation; NULL if either side is constant."""
    return div(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def autocorrelation(returns: DataFrame, keys: Sequence[str] = ("symbol",), value: str = "r", lags: Sequence[int] = (1, 5, 10, 20)) -> DataFrame:
    """Whole-series autocorrelation at each lag over pairs where both values are present."""
    keys = list(keys)
    kmax = max(lags)

    def fn(f, lay):
        W = L.WindowCols(lay)
        ls = {k: W.lag(F.col(value), k) for k in lags}
        f = W.apply(f)
        return L.WindowCols.drop(f.select("*", *[e.alias(f"_l{k}") for k, e in ls.items()]))

    lagged = L.windowed(returns.select(*keys, L.IDX, value), keys, fn, behind=kmax)
    parts = []
    for k in lags:
        x, y = F.col(value), F.col(f"_l{k}")
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        parts.append(F.struct(F.lit(k).alias("lag"), F.count(xs).alias("n_pairs"), F.covar_samp(xs, ys).alias("_cov"), F.stddev_samp(xs).alias("_sx"), F.stddev_samp(ys).alias("_sy")))
    agg = lagged.groupBy(*keys).agg(F.array(*parts).alias("_a"))
    e = agg.select(*keys, F.explode("_a").alias("_s")).select(*keys, "_s.*")
    ac = F.when(F.col("n_pairs") >= 2, div(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    return e.select(*keys, F.col("lag").cast("int"), F.col("n_pairs").cast("long"), ac.alias("autocorr"))


def volume_profile(returns: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Mean, median and deviation of volume; correlation of its relative change with |r|."""
    keys = list(keys)

    def fn(f, lay):
        W = L.WindowCols(lay)
        pv = W.lag(F.col("volume"))
        f = W.apply(f)
        return L.WindowCols.drop(f.withColumn("_vchg", div(F.col("volume"), pv) - 1))

    lagged = L.windowed(returns, keys, fn, behind=1)
    both = F.col("_vchg").isNotNull() & F.col("r").isNotNull()
    v, a = F.when(both, F.col("_vchg")), F.when(both, F.abs(F.col("r")))
    s = lagged.groupBy(*keys).agg(
        F.avg("volume").alias("mean_volume"),
        F.stddev_samp("volume").alias("std_volume"),
        F.count(v).alias("_np"),
        F.covar_samp(v, a).alias("_cov"),
        F.stddev_samp(v).alias("_sv"),
        F.stddev_samp(a).alias("_sa"),
    )
    med = exact_quantiles(returns, keys, "volume", [0.5], ["median_volume"]).drop("n")
    corr = F.when(F.col("_np") >= 2, div(F.col("_cov"), F.col("_sv") * F.col("_sa")))
    return s.join(med, keys, "left").select(*keys, "mean_volume", "median_volume", "std_volume", corr.alias("corr_volume_abs_return"))


def null_profile(features: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("symbol",), threshold: float = 0.5) -> DataFrame:
    """Share of NULL (or non-finite) values per feature and key, flagged above ``threshold``, with complete rows."""
    keys = list(keys)
    schema = T.StructType([*features.select(*keys).schema.fields, T.StructField("_n", T.LongType()), T.StructField("_whole", T.LongType()), T.StructField("_missing", T.ArrayType(T.LongType()))])

    def counted(batches):
        """The counts of each key in each batch: counting dozens of columns row by row is slow, and column by column it is not."""
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.select(keys).to_pandas().groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            first = np.unique(group, return_index=True)[1]
            missing = [~np.isfinite(batch.column(c).to_numpy(zero_copy_only=False).astype(float)) for c in columns]
            per_key = lambda flags: np.bincount(group, flags, len(first)).astype(np.int64)
            counts = np.stack([per_key(m) for m in missing], axis=1)
            found = [np.bincount(group), per_key(~np.logical_or.reduce(missing)), list(counts)]
            named = [batch.column(k).take(pa.array(first)) for k in keys]
            yield pa.RecordBatch.from_arrays([*named, *map(pa.array, found)], names=schema.fieldNames())

    agg = features.select(*keys, *columns).mapInArrow(counted, schema).groupBy(*keys).agg(
        F.sum("_n").alias("_n"),
        F.sum("_whole").alias("complete_rows"),
        *[F.sum(F.col("_missing")[i]).alias(f"_m_{i}") for i in range(len(columns))],
    )
    long = agg.select(
        *keys, "_n", "complete_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_m_{i}").alias("_k")) for i, c in enumerate(columns)])).alias("_s"),
    )
    share = F.col("_s._k") / F.col("_n")
    return long.select(*keys, F.col("_s.feature").alias("feature"), share.alias("null_share"), (share > threshold).alias("flagged"), F.col("complete_rows").cast("long"))


def histogram(values: DataFrame, keys: Sequence[str], value: str, bins: int = 100) -> DataFrame:
    """Equal-width density histogram from each key's min to max; every bin listed, empty ones with count 0."""
    keys = list(keys)
    x = F.col(value)
    vals = values.filter(x.isNotNull())
    rng = vals.groupBy(*keys).agg(F.count(x).alias("_n"), F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    j = vals.join(rng, keys)
    b = F.least(F.floor((x - F.col("_lo")) / width), F.lit(bins - 1)).cast("int")
    counts = j.filter(F.col("_hi") > F.col("_lo")).groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.filter(F.col("_hi") > F.col("_lo")).select(*keys, "_n", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = grid.join(counts, [*keys, "bin"], "left")
    w = (F.col("_hi") - F.col("_lo")) / bins
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    out = full.select(
        *keys, F.col("bin").cast("int"), (F.col("_lo") + F.col("bin") * w).alias("lo_edge"), (F.col("_lo") + (F.col("bin") + 1) * w).alias("hi_edge"),
        cnt.alias("count"), (cnt / (F.col("_n") * w)).alias("density"),
    )
    flat = rng.filter(F.col("_hi") == F.col("_lo")).select(
        *keys, F.lit(0).alias("bin"), F.col("_lo").alias("lo_edge"), F.col("_hi").alias("hi_edge"), F.col("_n").cast("long").alias("count"), F.lit(None).cast("double").alias("density")
    )
    return out.unionByName(flat)


def qq_points(residuals: DataFrame, keys: Sequence[str], value: str = "residual") -> DataFrame:
    """Ordered residuals against normal quantiles at Filliben's positions, with a least-squares line.

    Ranks come from a global sort by (keys, value): range partitioning splits
    a large series over many tasks, and each task's offset comes from a small
    table of per-partition counts.
    """
    keys = list(keys)
    vals = residuals.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("ordered"))
    ranked = L.index_rows(vals, keys, ["ordered"], bucket=F.floor(F.col("ordered") * 1e4))
    n = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.join(n, keys)
    i = (F.col(L.IDX) + 1).cast("double")
    nn = F.col("_n").cast("double")
    mn = F.pow(F.lit(0.5), 1.0 / nn)
    m = F.when(F.col(L.IDX) == F.col("_n") - 1, mn).when(F.col(L.IDX) == 0, 1.0 - mn).otherwise((i - 0.3175) / (nn + 0.365))
    pts = j.select(*keys, (F.col(L.IDX) + 1).cast("long").alias("i"), normal_ppf(m).alias("theoretical"), "ordered", "_n")
    line = pts.groupBy(*keys).agg(F.regr_slope("ordered", "theoretical").alias("slope"), F.regr_intercept("ordered", "theoretical").alias("intercept"))
    out = pts.join(line, keys)
    return out.select(*keys, "i", "theoretical", "ordered", F.when(F.col("_n") >= 2, F.col("slope")).alias("slope"), F.when(F.col("_n") >= 2, F.col("intercept")).alias("intercept"))


def rolling_performance(returns: DataFrame, keys: Sequence[str] = ("symbol",), value: str = "r", window: int = 60, rf: float = 0.02, periods: int = 252) -> DataFrame:
    """Rolling Sharpe of x - rf/P, rolling annualised volatility and mean return; NULL unless the window is full."""
    keys = list(keys)
    x = F.col(value)

    def fn(f, lay):
        t, kept = Trailing(), f.columns
        f = ordered(f.withColumn("_excess", x - rf / periods), lay.keys)
        sharpe = math.sqrt(periods) * t("mean", "_excess", window) / (t("std", "_excess", window) + EPS)
        spread, mean = t("std", value, window) * math.sqrt(periods), t("mean", value, window) * periods
        return t.apply(f).select(*kept, sharpe.alias("rolling_sharpe"), spread.alias("rolling_volatility"), mean.alias("rolling_return"))

    return L.windowed(returns, keys, fn, behind=window)


def monthly_returns(returns: DataFrame, keys: Sequence[str] = ("symbol",), value: str = "r") -> DataFrame:
    """Compounded return per calendar month as year x 12 month columns (NULL for months without rows)."""
    keys = list(keys)
    x = F.col(value)
    m = returns.filter(x.isNotNull()).groupBy(*keys, F.year("ts").alias("year"), F.month("ts").alias("_m")).agg((F.product(1.0 + x) - 1).alias("_ret"))
    wide = m.groupBy(*keys, "year").agg(*[F.max(F.when(F.col("_m") == k, F.col("_ret"))).alias(f"m{k:02d}") for k in range(1, 13)])
    return wide.select(*keys, F.col("year").cast("int"), *[f"m{k:02d}" for k in range(1, 13)])


def hashed_index(seed: int, n, *parts) -> F.Column:
    """A uniform draw in [0, n) from a hash of (seed, parts): the same on every rerun and partitioning."""
    h = F.xxhash64(F.lit(seed), *parts)
    return F.pmod(h, n.cast("long") if isinstance(n, F.Column) else F.lit(int(n)))


def _hashes(numbers: np.ndarray, before: np.ndarray) -> np.ndarray:
    """``xxhash64`` of columns that end in a 32-bit number, from the hash of the columns before it."""
    p1, p2, p3, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    h = (before + p5 + np.uint64(4)) ^ (numbers.astype(np.uint64) * p1)
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * p2 + p3
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


def resampled_equity(returns: DataFrame, keys: Sequence[str] = ("symbol",), value: str = "r", paths: int = 1000, steps: int = 252, capital: float = 100_000.0, seed: int = 42) -> DataFrame:
    """Bootstrap equity paths: each step draws one of the key's observed returns uniformly, with replacement.

    Every (key, path, step) draws a position among the key's values from a
    hash. The paths of a key whose values fit in one block are drawn and
    summarised in one go, so that no draw is ever moved. Longer series, of which there are
    fewer than blocks, have their draws joined to the values on (key, position).
    """
    keys = list(keys)
    vals = returns.filter(F.col(value).isNotNull()).dropna(subset=keys).select(*keys, "ts", F.col(value).cast("double").alias("_v"))
    vals = stored(L.index_rows(vals, keys, ["ts"], idx_col="_pos").select(*keys, "_pos", "_v"), "resampled")
    n = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    block = L.block_rows_default(returns)
    is_short = F.col("_n") <= block
    shares = (0.05, 0.5, 0.95)
    schema = T.StructType([*n.schema[: len(keys)], T.StructField("step", T.IntegerType()), *[T.StructField(c, T.DoubleType()) for c in ("mean_equity", "p05", "p50", "p95")]])

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf.sort_values("_pos")["_v"].to_numpy()
        start = pdf["_hash"].to_numpy()[:1].astype(np.int64).view(np.uint64)
        hashes = _hashes(np.arange(1, steps + 1)[None, :], _hashes(np.arange(paths), start)[:, None])
        with np.errstate(over="ignore", invalid="ignore"):
            equity = capital * np.cumprod(1.0 + values[hashes.view(np.int64) % len(values)], axis=1)
            found = [equity.mean(axis=0), *np.quantile(equity, shares, axis=0)]
        out = {**{k: [pdf[k].iloc[0]] * steps for k in keys}, "step": np.arange(1, steps + 1, dtype=np.int32)}
        return pd.DataFrame({**out, **dict(zip(("mean_equity", "p05", "p50", "p95"), found))})

    short = vals.join(n.where(is_short).select(*keys), keys).withColumn("_hash", F.xxhash64(F.lit(seed), *keys)).groupBy(*keys).applyInPandas(draw, schema)

    grid = n.where(~is_short).select(*keys, "_n", F.explode(F.sequence(F.lit(0), F.lit(paths - 1))).alias("path"))
    grid = grid.select(*keys, "_n", "path", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    draws = grid.select(*keys, "path", "step", hashed_index(seed, F.col("_n"), *[F.col(k) for k in keys], F.col("path"), F.col("step")).alias("_pos"))
    # Spark takes the draws for as few rows as there are keys and would broadcast them.
    picked = draws.hint("merge").join(vals, [*keys, "_pos"])
    w = Window.partitionBy(*keys, "path").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    eq = picked.select(*keys, "path", "step", (F.lit(capital) * F.product(1.0 + F.col("_v")).over(w)).alias("equity"))
    s = eq.groupBy(*keys, "step").agg(F.avg("equity").alias("mean_equity"), F.percentile("equity", F.array(*map(F.lit, shares))).alias("_q"))
    return short.unionByName(s.select(*keys, "step", "mean_equity", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))


def _seed_of(*parts) -> int:
    import hashlib

    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:8], "little")


def bootstrap_mean_ci(
    returns: DataFrame,
    keys: Sequence[str] = ("symbol",),
    value: str = "r",
    replicates: int = 10_000,
    confidence: float = 0.95,
    seed: int = 42,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Percentile bootstrap interval for the mean: ``replicates`` resamples of n values with replacement.

    A resample of n values is split exactly in two levels: first how many
    draws fall in each bucket of at most ``bucket_rows`` values (a
    multinomial per replicate, drawn per key over the small bucket table),
    then, inside each bucket, which of its values are drawn. Every task holds
    one bucket, never a whole key. Draws are seeded from (seed, key, bucket),
    so reruns give the same rows.
    """
    keys = list(keys)
    vals = returns.filter(F.col(value).isNotNull()).select(*keys, "ts", F.col(value).cast("double").alias("_v"))
    vals = L.index_rows(vals, keys, ["ts"], idx_col="_pos")
    vals = vals.withColumn("_b", (F.col("_pos") / bucket_rows).cast("long"))
    # Values in position order, so a seeded draw picks the same values on every run.
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_v"))), lambda e: e["_v"])
    buckets = vals.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_nb"), ordered.alias("_vals"))
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("_v").alias("mean")).filter(F.col("n") >= 2)

    key_fields = [f for f in sizes.schema.fields if f.name in keys]
    count_schema = T.StructType(key_fields + [T.StructField("_b", T.LongType()), T.StructField("_counts", T.ArrayType(T.LongType()))])

    def split_counts(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_b")
        nb = pdf["_nb"].to_numpy(dtype=np.int64)
        n = int(nb.sum())
        kv = tuple(pdf.iloc[0][k] for k in keys)
        rng = np.random.default_rng(_seed_of(seed, "counts", kv))
        counts = rng.multinomial(n, nb / n, size=replicates)  # replicates x buckets
        out = {k: [pdf.iloc[0][k]] * len(pdf) for k in keys}
        out["_b"] = pdf["_b"].to_numpy()
        out["_counts"] = [counts[:, j].tolist() for j in range(len(pdf))]
        return pd.DataFrame(out, columns=count_schema.fieldNames())

    counts = buckets.select(*keys, "_b", "_nb").join(sizes.select(*keys), keys).groupBy(*keys).applyInPandas(split_counts, count_schema)
    sums_schema = T.StructType(key_fields + [T.StructField("_sums", T.ArrayType(T.DoubleType()))])

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, row in pdf.iterrows():
            v = np.asarray(row["_vals"], dtype=float)
            c = np.asarray(row["_counts"], dtype=np.int64)
            kv = tuple(row[k] for k in keys)
            rng = np.random.default_rng(_seed_of(seed, "draws", kv, int(row["_b"])))
            sums = np.empty(len(c))
            step = max(1, 20_000_000 // max(1, int(c.mean()) + 1))
            for s in range(0, len(c), step):
                cc = c[s : s + step]
                total = int(cc.sum())
                if total == 0:
                    sums[s : s + step] = 0.0
                    continue
                drawn = v[rng.integers(0, len(v), size=total)]
                starts = np.concatenate([[0], np.cumsum(cc)[:-1]])
                seg = np.add.reduceat(drawn, np.minimum(starts, total - 1))
                sums[s : s + step] = np.where(cc > 0, seg, 0.0)
            rows.append({**{k: row[k] for k in keys}, "_sums": sums.tolist()})
        return pd.DataFrame(rows, columns=sums_schema.fieldNames())

    per_bucket = buckets.join(counts, [*keys, "_b"]).groupBy(*keys, "_b").applyInPandas(draw, sums_schema)
    reps = per_bucket.select(*keys, F.posexplode("_sums").alias("_r", "_s")).groupBy(*keys, "_r").agg(F.sum("_s").alias("_sum"))
    means = reps.join(sizes.select(*keys, "n"), keys).select(*keys, (F.col("_sum") / F.col("n")).alias("_m"))
    lo, hi = (1 - confidence) / 2, 1 - (1 - confidence) / 2
    q = means.groupBy(*keys).agg(F.percentile("_m", F.array(F.lit(lo), F.lit(hi))).alias("_q"))
    return sizes.join(q, keys).select(*keys, "n", "mean", F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper"))
