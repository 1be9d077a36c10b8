"""Time-ordered splits and fold bounds per series.

Ranges are half-open row positions ``[lo, hi)`` within a series. Bounds are
computed from the series' row count alone, so a bounds table has a handful of
rows per series; a fold has the rows of its key with ``lo <= idx < hi``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.plans import layout as L


def series_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def split_at(position: Column, n: Column, train: float = 0.7, val: float = 0.15, embargo: int = 10) -> Column:
    """Split of the row at ``position`` of a series of ``n`` rows: train [0, a), validation [a+e, b), test [b+e, n), else embargo.

    a = floor(n * train), b = floor(n * (train + val)) in double arithmetic.
    """
    if train + val >= 1.0:
        raise ValueError("train and validation ratios must sum below 1")
    a = F.floor(n.cast("double") * train)
    b = F.floor(n.cast("double") * (train + val))
    return (
        F.when(position < a, "train")
        .when((position >= a + embargo) & (position < b), "validation")
        .when(position >= b + embargo, "test")
        .otherwise("embargo")
    )


def temporal_split(rows: DataFrame, keys: Sequence[str] = ("symbol",), train: float = 0.7, val: float = 0.15, embargo: int = 10) -> DataFrame:
    """Add ``split``, the part of its series that a row is in; see ``split_at``."""
    keys = list(keys)
    split = split_at(F.col(L.IDX), F.col("n"), train, val, embargo)
    return rows.join(series_sizes(rows, keys), keys).withColumn("split", split).drop("n")


def walk_forward_bounds(sizes: DataFrame, keys: Sequence[str], folds: int = 5, min_train: int = 252, embargo: int = 10, expanding: bool = True) -> DataFrame:
    """keys, fold, role ('train'/'test'), lo, hi for expanding (or sliding) walk-forward folds."""
    keys = list(keys)
    t = F.floor((F.col("n") - min_train) / F.lit(folds))
    f = sizes.select(*keys, "n", t.alias("t"), F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    train_hi = F.lit(min_train) + F.col("fold") * F.col("t")
    test_lo = train_hi + embargo
    test_hi = F.least(test_lo + F.col("t"), F.col("n"))
    train_lo = F.lit(0) if expanding else F.col("fold") * F.col("t")
    f = f.select(*keys, F.col("fold").cast("int").alias("fold"), train_lo.alias("tr_lo"), train_hi.alias("tr_hi"), test_lo.alias("te_lo"), test_hi.alias("te_hi"))
    f = f.filter(F.col("te_hi") > F.col("te_lo"))
    roles = F.array(
        F.struct(F.lit("train").alias("role"), F.col("tr_lo").alias("lo"), F.col("tr_hi").alias("hi")),
        F.struct(F.lit("test").alias("role"), F.col("te_lo").alias("lo"), F.col("te_hi").alias("hi")),
    )
    out = f.select(*keys, "fold", F.explode(roles).alias("_r"))
    return out.select(*keys, "fold", "_r.role", F.col("_r.lo").cast("long").alias("lo"), F.col("_r.hi").cast("long").alias("hi"))


def purged_bounds(sizes: DataFrame, keys: Sequence[str], folds: int = 5, embargo_pct: float = 0.01) -> DataFrame:
    """keys, fold, role, part, lo, hi for purged k-fold: one test block and up to two train ranges."""
    keys = list(keys)
    s = F.floor(F.col("n") / F.lit(folds))
    e = F.floor(F.col("n").cast("double") * embargo_pct)
    f = sizes.select(*keys, "n", s.alias("s"), e.alias("e"), F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    te_lo = F.col("fold") * F.col("s")
    te_hi = (F.col("fold") + 1) * F.col("s")
    parts = F.array(
        F.struct(F.lit("test").alias("role"), F.lit(0).alias("part"), te_lo.alias("lo"), te_hi.alias("hi")),
        F.struct(F.lit("train").alias("role"), F.lit(0).alias("part"), F.lit(0).cast("long").alias("lo"), F.greatest(te_lo - F.col("e"), F.lit(0)).alias("hi")),
        F.struct(F.lit("train").alias("role"), F.lit(1).alias("part"), F.least(te_hi + F.col("e"), F.col("n")).alias("lo"), F.col("n").alias("hi")),
    )
    out = f.select(*keys, F.col("fold").cast("int").alias("fold"), F.explode(parts).alias("_p"))
    out = out.select(*keys, "fold", "_p.role", F.col("_p.part").cast("int").alias("part"), F.col("_p.lo").cast("long").alias("lo"), F.col("_p.hi").cast("long").alias("hi"))
    return out.filter(F.col("hi") > F.col("lo"))


def tuning_bounds(sizes: DataFrame, keys: Sequence[str], folds: int = 5) -> DataFrame:
    """keys, fold, role ('train'/'validation'), lo, hi: expanding folds of size floor(n/(k+1)), no embargo."""
    keys = list(keys)
    s = F.floor(F.col("n") / F.lit(folds + 1))
    f = sizes.select(*keys, s.alias("s"), F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold")).filter(F.col("s") > 0)
    roles = F.array(
        F.struct(F.lit("train").alias("role"), F.lit(0).cast("long").alias("lo"), ((F.col("fold") + 1) * F.col("s")).alias("hi")),
        F.struct(F.lit("validation").alias("role"), ((F.col("fold") + 1) * F.col("s")).alias("lo"), ((F.col("fold") + 2) * F.col("s")).alias("hi")),
    )
    out = f.select(*keys, F.col("fold").cast("int").alias("fold"), F.explode(roles).alias("_r"))
    return out.select(*keys, "fold", "_r.role", F.col("_r.lo").cast("long").alias("lo"), F.col("_r.hi").cast("long").alias("hi"))
