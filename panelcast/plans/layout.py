"""Physical layout of ordered series: positions, row blocks, look-back halos, carries.

Most operators are defined on row positions within a series (a key such as
one instrument, or one model on one instrument). Partitioning a window by the
key alone would put every row of a series in one task, and one instrument may
hold a third of all rows. Instead:

* ``index_rows`` hash-partitions by ``(keys, calendar day)``, so a long series
  spans many tasks, numbers the rows inside each day and adds the count of
  the series' earlier days, giving each row's 0-based position ``idx``.
* ``add_blocks`` cuts every series into blocks of ``block_rows`` positions.
  Windows partition by ``(keys, _blk)``, so a task holds at most one block.
* ``with_halo`` copies the last ``halo`` rows of each block into the next
  block, so bounded look-back windows are exact on a block's own rows;
  ``drop_halo`` removes the copies afterwards.
* ``running`` and ``prefix_scan`` compute prefix quantities (running sums,
  products, extremes and exponential averages) block by block and add the
  carry of the earlier blocks from a small per-block table.

For short series all of this degenerates to one block per series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BLOCK_ROWS = 200_000
BLOCK_CONF = "panelcast.series.blockRows"

IDX = "idx"
BLK = "_blk"
HALO = "_halo"


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def block_rows_default(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_CONF, str(DEFAULT_BLOCK_ROWS)))


BKT = "_bkt"


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL keys match NULL keys (a NULL key is its own series)."""
    cols = list(cols)
    r = right.select(*[F.col(c).alias(f"_rk_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_rk_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_rk_{c}" for c in cols])


def default_bucket(order_col: str) -> Column:
    """Calendar day of a timestamp: the unit whose row count is bounded by the bar frequency."""
    return F.to_date(F.col(order_col))


def _plain_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by a NULL flag and a filled value, so equi-joins on them match NULL with NULL.

    Joining on these plain columns (instead of null-safe comparisons) lets a
    join reuse a hash partitioning on the same columns.
    """
    fill = {"string": F.lit(""), "date": F.lit("1970-01-01").cast("date"), "timestamp_ntz": F.lit("1970-01-01").cast("timestamp_ntz")}
    cols, names = [], []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType.simpleString()
        default = fill.get(dtype, F.lit(0).cast(dtype))
        cols += [F.col(k).isNull().alias(f"_nn{i}"), F.coalesce(F.col(k), default).alias(f"_nk{i}")]
        names += [f"_nn{i}", f"_nk{i}"]
    return df.select("*", *cols), names


def plain_key_names(keys: Sequence[str]) -> list[str]:
    return [n for i in range(len(keys)) for n in (f"_nn{i}", f"_nk{i}")]


def bucketed(df: DataFrame, keys: Sequence[str], bucket: Column, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition by (keys, bucket), keys as plain columns (see ``_plain_keys``).

    Grouping by any superset of those columns, the numbering window and the
    offset join in ``index_bucketed`` all reuse this one exchange. A long
    series spreads over as many tasks as it has buckets.
    """
    n = _num_partitions(df, num_partitions)
    df, pk = _plain_keys(df, list(keys))
    return df.withColumn(BKT, bucket).repartition(n, *pk, BKT)


def index_bucketed(df: DataFrame, keys: Sequence[str], order: Sequence[str], idx_col: str = IDX) -> DataFrame:
    """Positions for a frame from ``bucketed``.

    Row numbers inside each (key, bucket) use the existing partitioning; each
    bucket's offset is the running count of earlier buckets, from a table with
    one row per (key, bucket) whose per-key size is bounded by the calendar
    span, not by the data. Everything is deterministic, so a recomputed task
    after an executor loss gives the same positions.
    """
    keys = list(keys)
    pk = plain_key_names(keys)
    if not all(c in df.columns for c in pk):
        df, pk = _plain_keys(df, keys)
    w = Window.partitionBy(*pk, BKT).orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(w) - 1)
    counts = numbered.groupBy(*pk, BKT).agg(F.count(F.lit(1)).alias("_cnt"))
    wo = Window.partitionBy(*pk).orderBy(BKT).rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select(*pk, BKT, F.coalesce(F.sum("_cnt").over(wo), F.lit(0)).alias("_off"))
    out = numbered.join(offs, on=[*pk, BKT], how="inner")
    return out.withColumn(idx_col, (F.col("_off") + F.col("_rn")).cast("long")).drop("_rn", "_off", BKT, *pk)


def index_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    idx_col: str = IDX,
    bucket: Column | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``idx``: the 0-based position of each row within its key, by ``order``.

    ``(keys, order)`` must be unique. ``bucket`` is a coarsening of the first
    order column (default: its calendar day); no key's rows are gathered into
    one task beyond one bucket.
    """
    bkt = bucket if bucket is not None else default_bucket(order[0])
    return index_bucketed(bucketed(df, keys, bkt, num_partitions), keys, order, idx_col)


def add_blocks(df: DataFrame, block_rows: int, idx_col: str = IDX) -> DataFrame:
    return df.withColumn(BLK, F.floor(F.col(idx_col) / F.lit(int(block_rows))).cast("long"))


def with_halo(df: DataFrame, block_rows: int, halo: int, idx_col: str = IDX, ahead: int = 0) -> DataFrame:
    """Copy the last ``halo`` rows of every block into the next block and the
    first ``ahead`` rows into the previous block (flag ``_halo``)."""
    if halo <= 0 and ahead <= 0:
        return df.withColumn(HALO, F.lit(False))
    pos = F.col(idx_col) % F.lit(int(block_rows))
    moves = [F.lit(0)]
    moves.append(F.when(pos >= F.lit(int(block_rows - halo)), F.lit(1)) if halo > 0 else F.lit(None))
    moves.append(F.when((pos < F.lit(int(ahead))) & (F.col(BLK) > 0), F.lit(-1)) if ahead > 0 else F.lit(None))
    out = df.withColumn("_mv", F.explode(F.filter(F.array(*[m.cast("int") for m in moves]), lambda m: m.isNotNull())))
    out = out.withColumn(HALO, F.col("_mv") != 0).withColumn(BLK, F.col(BLK) + F.col("_mv"))
    return out.drop("_mv")


def drop_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(HALO)).drop(HALO)


def block_window(keys: Sequence[str], idx_col: str = IDX) -> Window:
    return Window.partitionBy(*keys, BLK).orderBy(idx_col)


@dataclass(frozen=True)
class Layout:
    """How a series frame is cut: keys, block size and the halo the windows need."""

    keys: tuple[str, ...]
    block_rows: int
    halo: int = 0

    @property
    def w(self) -> Window:
        return block_window(self.keys)

    def rows(self, p: int) -> Window:
        """The current row and the p-1 before it."""
        return self.w.rowsBetween(-(p - 1), 0)

    def between(self, lo: int, hi: int) -> Window:
        return self.w.rowsBetween(lo, hi)

    def full(self, agg: Column, x: Column, p: int) -> Column:
        """``agg`` over the trailing p rows, NULL unless all p values of x are present."""
        wp = self.rows(p)
        return F.when(F.count(x).over(wp) == p, agg.over(wp))

    def lag(self, x, k: int = 1) -> Column:
        x = F.col(x) if isinstance(x, str) else x
        return F.lag(x, k).over(self.w)


def make_layout(df: DataFrame, keys: Sequence[str], halo: int, block_rows: int | None = None) -> Layout:
    b = int(block_rows or block_rows_default(df))
    return Layout(tuple(keys), max(b, halo, 1), halo)


def windowed(df: DataFrame, keys: Sequence[str], fn, behind: int = 0, ahead: int = 0, block_rows: int | None = None) -> DataFrame:
    """Run ``fn(frame, layout)`` on blocks of each series with look-back/look-ahead copies.

    ``df`` carries ``keys`` and the position ``idx``. Window expressions built
    from ``layout.w`` partition by ``(keys, _blk)``: no task holds more than one
    block plus its halo, however long a series is. The copies are removed
    afterwards, so each input row appears once in the result.
    """
    lay = make_layout(df, keys, max(behind, ahead), block_rows)
    framed = with_halo(add_blocks(df, lay.block_rows), lay.block_rows, behind, ahead=ahead)
    return drop_halo(fn(framed, lay)).drop(BLK)


def blocked(df: DataFrame, keys: Sequence[str], fn, block_rows: int | None = None) -> DataFrame:
    """Run ``fn(frame, layout)`` on a frame cut into blocks without copies (for prefix scans)."""
    lay = make_layout(df, keys, 0, block_rows)
    return fn(add_blocks(df, lay.block_rows), lay).drop(BLK)


# ---------------------------------------------------------------------------
# Prefix quantities with block carries
# ---------------------------------------------------------------------------

_RUNNING_AGG = {
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
    "product": F.product,
}


def running(df: DataFrame, lay: Layout, specs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Running aggregates from the start of each series, on a frame with ``_blk`` and no halo.

    ``specs`` maps an output name to ``(kind, expression)`` with kind one of
    sum, product, max, min. Each block computes its local running value and
    combines it with the aggregate of all earlier blocks (a table with one row
    per block). NULL inputs are skipped, as in SQL aggregates.
    """
    keys = list(lay.keys)
    wcum = lay.w.rowsBetween(Window.unboundedPreceding, 0)
    locals_ = {name: _RUNNING_AGG[kind](expr).over(wcum) for name, (kind, expr) in specs.items()}
    totals = df.groupBy(*keys, BLK).agg(
        *[_RUNNING_AGG[kind](expr).alias(f"_tot_{name}") for name, (kind, expr) in specs.items()]
    )
    wprev = Window.partitionBy(*keys).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        *keys,
        BLK,
        *[_RUNNING_AGG[kind](F.col(f"_tot_{name}")).over(wprev).alias(f"_car_{name}") for name, (kind, _) in specs.items()],
    )
    out = join_on(df.select("*", *[c.alias(f"_loc_{n}") for n, c in locals_.items()]), carries, [*keys, BLK], "left")
    combined = []
    for name, (kind, _) in specs.items():
        loc, car = F.col(f"_loc_{name}"), F.col(f"_car_{name}")
        if kind == "sum":
            val = F.when(car.isNull(), loc).when(loc.isNull(), car).otherwise(loc + car)
        elif kind == "product":
            val = F.when(car.isNull(), loc).when(loc.isNull(), car).otherwise(loc * car)
        elif kind == "max":
            val = F.greatest(loc, car)
        else:
            val = F.least(loc, car)
        combined.append(val.alias(name))
    drop = [f"_loc_{n}" for n in specs] + [f"_car_{n}" for n in specs]
    return out.select("*", *combined).drop(*drop)


@dataclass(frozen=True)
class ExpSpec:
    """y_i = (1 - alpha) * y_(i-1) + alpha * x_i, seeded so that y_0 = x_0 (``seed_first``) or 0."""

    name: str
    source: str
    alpha: float
    seed_first: bool = True


# ---------------------------------------------------------------------------
# One-pass prefix scans
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class DiffScan:
    """Exponential average of the difference of two ``ExpSpec`` outputs (e.g. MACD's signal line),
    seeded with the first difference."""

    name: str
    left: str
    right: str
    alpha: float


def _pow(base: float, e: Column) -> Column:
    return F.pow(F.lit(float(base)), e)


def prefix_scan(
    df: DataFrame,
    lay: Layout,
    emas: Sequence[ExpSpec] = (),
    sums: dict[str, str] | None = None,
    diffs: Sequence[DiffScan] = (),
    prev: Sequence[str] = (),
) -> DataFrame:
    """Exponential averages, running sums and previous-row values on a blocked frame.

    Three steps, each reading the frame once:

    1. One aggregation per block gives what a block hands to the next: for an
       exponential average its block-end value started from zero (a weighted
       sum with closed-form weights, also for an average of a difference of
       two averages), for a running sum the block total, and the block's last
       row for previous-row values.
    2. A fold over that table (one row per block, per series) turns these into
       carries: the value each block starts from.
    3. One Arrow-batched pandas pass per block runs the recurrences from the
       carries. Nothing in it depends on other blocks.

    Exponential inputs must be non-NULL; running sums skip NULLs.
    """
    keys = list(lay.keys)
    sums = dict(sums or {})
    B = int(lay.block_rows)
    pos = (F.col(IDX) - F.col(BLK) * F.lit(B)).cast("double")
    by_name = {s.name: s for s in emas}
    aggs = []
    for s in emas:
        b = 1.0 - s.alpha
        aggs.append(F.sum(F.lit(s.alpha) * F.col(s.source) * _pow(b, F.lit(B - 1.0) - pos)).alias(f"_end_{s.name}"))
        aggs.append(F.min_by(F.col(s.source), F.col(IDX)).alias(f"_first_{s.name}"))
    for d in diffs:
        b9 = 1.0 - d.alpha
        terms = []
        for sign, ref in ((1.0, by_name[d.left]), (-1.0, by_name[d.right])):
            bx = 1.0 - ref.alpha
            w = F.lit(sign * ref.alpha * d.alpha / (b9 - bx)) * (_pow(b9, F.lit(float(B)) - pos) - _pow(bx, F.lit(float(B)) - pos))
            terms.append(F.col(ref.source) * w)
        aggs.append(F.sum(terms[0] + terms[1]).alias(f"_end_{d.name}"))
    for name, src in sums.items():
        aggs.append(F.sum(F.col(src)).alias(f"_tot_{name}"))
    for c in prev:
        aggs.append(F.max_by(F.col(c), F.col(IDX)).alias(f"_last_{c}"))
    blocks = df.groupBy(*keys, BLK).agg(*aggs)

    carry_fields = [f for f in blocks.schema.fields if f.name in keys] + [T.StructField(BLK, T.LongType())]
    carry_names = [f"_c_{s.name}" for s in emas] + [f"_c_{d.name}" for d in diffs] + [f"_c_{n}" for n in sums] + [f"_c_prev_{c}" for c in prev]
    carry_schema = T.StructType(carry_fields + [T.StructField(n, T.DoubleType()) for n in carry_names])
    rho = {s.name: (1.0 - s.alpha) ** B for s in emas}
    gain = {}
    for d in diffs:
        b9 = 1.0 - d.alpha
        for ref in (by_name[d.left], by_name[d.right]):
            bx = 1.0 - ref.alpha
            gain[(d.name, ref.name)] = d.alpha * bx * (b9**B - bx**B) / (b9 - bx)

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BLK).reset_index(drop=True)
        n = len(pdf)
        res = {k: pdf[k].to_numpy() for k in keys}
        res[BLK] = pdf[BLK].to_numpy()
        car = {}
        for s in emas:
            e = pdf[f"_end_{s.name}"].to_numpy(dtype=float)
            c = np.empty(n)
            c[0] = float(pdf.loc[0, f"_first_{s.name}"]) if s.seed_first else 0.0
            for k in range(1, n):
                c[k] = rho[s.name] * c[k - 1] + e[k - 1]
            car[s.name] = c
            res[f"_c_{s.name}"] = c
        for d in diffs:
            e = pdf[f"_end_{d.name}"].to_numpy(dtype=float)
            cl, cr = car[d.left], car[d.right]
            c = np.empty(n)
            c[0] = cl[0] - cr[0]
            r9 = (1.0 - d.alpha) ** B
            for k in range(1, n):
                c[k] = r9 * c[k - 1] + e[k - 1] + cl[k - 1] * gain[(d.name, d.left)] - cr[k - 1] * gain[(d.name, d.right)]
            res[f"_c_{d.name}"] = c
        for name in sums:
            t = np.nan_to_num(pdf[f"_tot_{name}"].to_numpy(dtype=float), nan=0.0)
            res[f"_c_{name}"] = np.concatenate([[0.0], np.cumsum(t)[:-1]])
        for c in prev:
            last = pdf[f"_last_{c}"].to_numpy(dtype=float)
            res[f"_c_prev_{c}"] = np.concatenate([[np.nan], last[:-1]])
        return pd.DataFrame(res, columns=carry_schema.fieldNames())

    carries = blocks.groupBy(*keys).applyInPandas(fold, carry_schema)
    joined = join_on(df, carries, [*keys, BLK], "left")

    out_fields = list(df.schema.fields)
    outs = [s.name for s in emas] + [d.name for d in diffs] + list(sums) + [f"prev_{c}" for c in prev]
    out_schema = T.StructType(out_fields + [T.StructField(n, T.DoubleType()) for n in outs])
    names = [f.name for f in out_fields]

    def ewm_from(x: np.ndarray, alpha: float, start: float) -> np.ndarray:
        s = pd.Series(np.concatenate([[start], x]))
        return s.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(IDX).reset_index(drop=True)
        res = pdf[names].copy()
        vals = {}
        for s in emas:
            vals[s.name] = ewm_from(pdf[s.source].to_numpy(dtype=float), s.alpha, float(pdf[f"_c_{s.name}"].iloc[0]))
            res[s.name] = vals[s.name]
        for d in diffs:
            x = vals[d.left] - vals[d.right]
            res[d.name] = ewm_from(x, d.alpha, float(pdf[f"_c_{d.name}"].iloc[0]))
        for name, src in sums.items():
            x = pdf[src].to_numpy(dtype=float)
            res[name] = np.nancumsum(x) + float(pdf[f"_c_{name}"].iloc[0])
        for c in prev:
            x = pdf[c].to_numpy(dtype=float)
            res[f"prev_{c}"] = np.concatenate([[pdf[f"_c_prev_{c}"].iloc[0]], x[:-1]])
        return res[out_schema.fieldNames()]

    return joined.groupBy(*keys, BLK).applyInPandas(scan, out_schema)


_WCOUNTER = [0]


class WindowCols:
    """Collects window aggregates as named columns before any arithmetic uses them.

    An expression that references a window aggregate twice (for example a
    guarded ratio) would make Spark evaluate the aggregate twice. Each
    distinct window expression is registered once here, materialised by
    ``apply`` in one projection, and later expressions refer to it by name.
    """

    def __init__(self, lay: Layout):
        self.lay = lay
        self.exprs: dict[str, tuple[str, Column]] = {}

    def add(self, expr: Column) -> Column:
        key = str(expr)
        if key not in self.exprs:
            _WCOUNTER[0] += 1
            self.exprs[key] = (f"_w{_WCOUNTER[0]}", expr)
        return F.col(self.exprs[key][0])

    def over(self, agg: Column, p: int) -> Column:
        return self.add(agg.over(self.lay.rows(p)))

    def frame(self, agg: Column, lo: int, hi: int) -> Column:
        return self.add(agg.over(self.lay.between(lo, hi)))

    def full(self, agg: Column, x: Column, p: int) -> Column:
        """``agg`` over the trailing p rows, NULL unless all p values of x are present."""
        return F.when(self.over(F.count(x), p) == p, self.over(agg, p))

    def lag(self, x: Column, k: int = 1) -> Column:
        return self.add(F.lag(x, k).over(self.lay.w))

    def lead(self, x: Column, k: int = 1) -> Column:
        return self.add(F.lead(x, k).over(self.lay.w))

    def apply(self, df: DataFrame) -> DataFrame:
        out = df.select("*", *[e.alias(n) for n, e in self.exprs.values()])
        self.exprs = {}
        return out

    @staticmethod
    def drop(df: DataFrame) -> DataFrame:
        return df.drop(*[c for c in df.columns if c.startswith("_w") and c[2:].isdigit()])
