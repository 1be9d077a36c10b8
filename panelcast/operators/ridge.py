"""Ridge regression fitted per group from co-moments.

Minimises ``sum (y - a - x.b)^2 + alpha * |b|^2`` with the intercept ``a``
not penalised. Training rows are reduced by a grouped aggregation to the
sufficient statistics (n, sums, cross-products); partial aggregation happens
map-side, so a group of any size costs one small row per task. The solve then
runs on that table, one tiny linear system per group, in an Arrow-batched
function. No training row reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _solve(n, sx, sy, sxx, sxy, alpha):
    mx = sx / n
    my = sy / n
    cxx = sxx - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    k = len(sx)
    b = np.linalg.solve(cxx + alpha * np.eye(k), cxy) if k else np.zeros(0)
    a = my - float(mx @ b) if k else my
    return a, b


def ridge_fit_long(rows: DataFrame, keys: Sequence[str], member: str, value: str, label: str, alpha: float = 1.0, min_rows: int = 2) -> tuple[DataFrame, DataFrame]:
    """Ridge on a long table: one row per (keys, row id ``ts``, member) with the member's value.

    Every row id must have a value for every member of its group. Returns
    (coefficients: keys, member, coef; intercepts: keys, n_train, intercept).
    Cross-products come from a self-join on (keys, ts), which never grows a
    key beyond the member count squared per row.
    """
    keys = list(keys)
    a = rows.select(*keys, "ts", F.col(member).alias("_m1"), F.col(value).alias("_v1"), F.col(label).alias("_y"))
    b = rows.select(*keys, "ts", F.col(member).alias("_m2"), F.col(value).alias("_v2"))
    cross = a.join(b, on=[*keys, "ts"]).groupBy(*keys, "_m1", "_m2").agg(F.sum(F.col("_v1") * F.col("_v2")).alias("_s"))
    single = a.groupBy(*keys, "_m1").agg(F.sum("_v1").alias("_sx"), F.sum(F.col("_v1") * F.col("_y")).alias("_sxy"))
    per_row = a.select(*keys, "ts", "_y").distinct()
    tot = per_row.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_sy"))
    packed = (
        cross.groupBy(*keys).agg(F.collect_list(F.struct("_m1", "_m2", "_s")).alias("_cross"))
        .join(single.groupBy(*keys).agg(F.collect_list(F.struct("_m1", "_sx", "_sxy")).alias("_single")), keys)
        .join(tot, keys)
        .filter(F.col("_n") >= min_rows)
    )
    key_fields = [f for f in packed.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("n_train", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("coefs", T.MapType(T.StringType(), T.DoubleType())),
        ]
    )

    def solve(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                members = sorted({s["_m1"] for s in row["_single"]})
                pos = {m: i for i, m in enumerate(members)}
                k = len(members)
                sx = np.zeros(k)
                sxy = np.zeros(k)
                for s in row["_single"]:
                    sx[pos[s["_m1"]]] = s["_sx"]
                    sxy[pos[s["_m1"]]] = s["_sxy"]
                sxx = np.zeros((k, k))
                for s in row["_cross"]:
                    sxx[pos[s["_m1"]], pos[s["_m2"]]] = s["_s"]
                a_, b_ = _solve(float(row["_n"]), sx, float(row["_sy"]), sxx, sxy, alpha)
                rec = {kk: row[kk] for kk in keys}
                rec.update(n_train=int(row["_n"]), intercept=float(a_), coefs={m: float(b_[pos[m]]) for m in members})
                out.append(rec)
            yield pd.DataFrame(out, columns=schema.fieldNames())

    fits = packed.mapInPandas(solve, schema)
    coefs = fits.select(*keys, F.explode("coefs").alias(member, "coef"))
    return coefs, fits.select(*keys, "n_train", "intercept")
