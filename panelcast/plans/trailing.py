"""Statistics over each row and the rows before it, on blocks of series whose rows are in order.

Spark deals the blocks over tasks and sorts them (``ordered``). Each task then
reads its rows once, in Arrow batches, and computes all asked windows of a
batch at once; between batches it keeps only as many rows as the longest window
has. A window of p rows costs p additions of arrays, and no row is ever stored.

Exponential averages and running sums start anew with each block. ``memory``
tells how many rows before a block make an average right to double precision.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.plans.layout import BLK, IDX

SERIES = "_series"


def ordered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each block in one task with its rows in order; ``Trailing`` needs frames made from this one row by row."""
    df = df.withColumn(SERIES, F.xxhash64(*keys, BLK))
    return df.repartition(*keys, BLK).sortWithinPartitions(*keys, BLK, IDX)


def memory(alpha: float) -> int:
    """Rows after which an exponential average holds less than 1e-17 of what came before."""
    return math.ceil(40 / alpha)


def _total(x: np.ndarray, p: int) -> np.ndarray:
    n = len(x) - p + 1
    out = np.zeros(n)
    for k in range(p):
        out += x[k : k + n]
    return out


def _extreme(pick):
    def of(x: np.ndarray, p: int) -> np.ndarray:
        n = len(x) - p + 1
        out = x[:n].copy()
        for k in range(1, p):
            pick(out, x[k : k + n], out=out)
        return out

    return of


def _variance(x: np.ndarray, p: int) -> np.ndarray:
    """Sample variance, updated value by value, so that equal values give exactly 0."""
    n = len(x) - p + 1
    mean, squares = np.zeros(n), np.zeros(n)
    for k in range(p):
        off = x[k : k + n] - mean
        step = off / (k + 1)
        mean += step
        squares += off * (off - step)
    return squares / (p - 1)


def _mean_distance(x: np.ndarray, p: int) -> np.ndarray:
    """Mean distance of a window's values from their mean."""
    n = len(x) - p + 1
    mean, out = _total(x, p) / p, np.zeros(n)
    for k in range(p):
        out += np.abs(x[k : k + n] - mean)
    return out / p


STATISTICS = {
    "sum": _total,
    "mean": lambda x, p: _total(x, p) / p,
    "max": _extreme(np.maximum),
    "min": _extreme(np.minimum),
    "var": _variance,
    "std": lambda x, p: np.sqrt(_variance(x, p)),
    "mean_distance": _mean_distance,
}


def _averaged(x: np.ndarray, alpha: float, before: float) -> np.ndarray:
    return pd.Series(np.concatenate([[before], x])).ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]


def _running(x: np.ndarray, _, before: float) -> np.ndarray:
    return np.nancumsum(np.concatenate([[before], x]))[1:]


class Trailing:
    """Collects statistics of columns over p rows; ``apply`` adds them all. Each is NULL unless the window has p values."""

    def __init__(self):
        self.asked: dict[tuple[str, str, int], str] = {}
        self.scans: dict[str, tuple] = {}

    def __call__(self, statistic: str, column: str, p: int) -> Column:
        return F.col(self.asked.setdefault((statistic, column, p), f"_{statistic}{p}_{column}"))

    def average(self, column: str, alpha: float, from_zero: bool = False) -> Column:
        """Exponential average of a column without NULLs: y = (1 - alpha) * previous y + alpha * x, at first x, or alpha * x ``from_zero``."""
        name = f"_average{len(self.scans)}_{column}"
        self.scans[name] = (_averaged, column, alpha, 0.0 if from_zero else None)
        return F.col(name)

    def running(self, column: str) -> Column:
        """Sum of a column since the first row of the block's frame, NULLs left out."""
        name = f"_running{len(self.scans)}_{column}"
        self.scans[name] = (_running, column, None, 0.0)
        return F.col(name)

    def apply(self, df: DataFrame) -> DataFrame:
        asked, scans = self.asked, self.scans
        self.asked, self.scans = {}, {}
        if not asked and not scans:
            return df
        sources = sorted({c for _, c, _ in asked} | {c for _, c, _, _ in scans.values()})
        behind = max([p for _, _, p in asked], default=1) - 1
        schema = T.StructType([*df.schema.fields, *[T.StructField(name, T.DoubleType()) for name in (*asked.values(), *scans)]])

        def run(batches):
            kept, last, reached = {}, None, {}
            for batch in batches:
                n = batch.num_rows
                if not n:
                    continue
                now = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in (SERIES, *sources)}
                rows = {c: np.concatenate([kept[c], x]) if kept else x for c, x in now.items()}
                series, new = rows[SERIES], []
                with np.errstate(all="ignore"):
                    for statistic, column, p in asked:
                        found = np.full(len(series), np.nan)
                        if len(series) >= p:
                            whole = series[p - 1 :] == series[: len(series) - p + 1]
                            found[p - 1 :] = np.where(whole, STATISTICS[statistic](rows[column].astype(float, copy=False), p), np.nan)
                        new.append(pa.array(found[len(series) - n :], from_pandas=True))
                    own = now[SERIES]
                    starts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1), n]
                    for name, (scan, column, alpha, first) in scans.items():
                        x, parts = now[column].astype(float, copy=False), []
                        for a, b in zip(starts[:-1], starts[1:]):
                            goes_on = a == 0 and own[0] == last
                            parts.append(scan(x[a:b], alpha, reached[name] if goes_on else x[a] if first is None else first))
                        reached[name] = parts[-1][-1]
                        new.append(pa.array(np.concatenate(parts), from_pandas=True))
                last = own[-1]
                kept = {c: x[max(0, len(x) - behind) :] for c, x in rows.items()}
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=schema.fieldNames())

        return df.mapInArrow(run, schema)
