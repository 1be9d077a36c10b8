"""Preprocessing and dataset assembly: fills, clipping, scaling, labels, aligned sets, sequence windows.

Fitted steps (clip, scale) fit per-series statistics with a grouped
aggregation and apply them with a join on the key; the statistics table has
one row per series. Fills look for the nearest non-missing value before and
after each row; across blocks of a long series the nearest value comes from
a table with one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import EPS, div, is_finite
from panelcast.functions.quantiles import exact_quantiles
from panelcast.plans import layout as L

# ---------------------------------------------------------------------------
# One-bar returns
# ---------------------------------------------------------------------------


def bar_returns(bars: DataFrame, keys: Sequence[str] = ("symbol",), keep: Sequence[str] = ("volume",)) -> DataFrame:
    """keys, ts, idx, ``keep`` columns and r = close / previous close - 1 (NULL on the first bar and after a zero close)."""
    keys = list(keys)
    df = bars.select(*keys, "ts", L.IDX, "close", *[k for k in keep if k != "close"])

    def fn(f, lay):
        W = L.WindowCols(lay)
        prev = W.lag(F.col("close"))
        f = W.apply(f)
        return L.WindowCols.drop(f.withColumn("r", div(F.col("close"), prev) - 1))

    return L.windowed(df, keys, fn, behind=1)


# ---------------------------------------------------------------------------
# Fitted per-series transforms
# ---------------------------------------------------------------------------


def clip_outliers(df: DataFrame, keys: Sequence[str], cols: Sequence[str], k: float = 5.0, suffix: str = "_clipped") -> DataFrame:
    """Clip each column to mean +/- k sample deviations fitted per series over non-NULL values.

    A zero or undefined deviation counts as 1; ``k <= 0`` disables clipping.
    NULL stays NULL.
    """
    keys = list(keys)
    if k <= 0:
        return df.select("*", *[F.col(c).alias(f"{c}{suffix}") for c in cols])
    stats = df.groupBy(*keys).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols]
    )
    j = df.join(stats, keys, "left")
    out = []
    for c in cols:
        s = F.col(f"_s_{c}")
        s = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
        lo = F.col(f"_m_{c}") - k * s
        hi = F.col(f"_m_{c}") + k * s
        x = F.col(c)
        out.append(F.when(x.isNotNull(), F.least(F.greatest(x, lo), hi)).alias(f"{c}{suffix}"))
    return j.select(*df.columns, *out)


def scale(df: DataFrame, keys: Sequence[str], cols: Sequence[str], method: str = "robust", suffix: str = "_scaled") -> DataFrame:
    """Scale columns per series: ``standard`` (mean, population deviation), ``robust`` (median, IQR) or ``minmax``.

    Statistics are fitted over non-NULL values; a zero scale counts as 1.
    The exact quantiles for ``robust`` never gather a series in one task.
    """
    keys = list(keys)
    if method == "standard":
        stats = df.groupBy(*keys).agg(
            *[F.avg(c).alias(f"_c_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols]
        )
    elif method == "minmax":
        stats = df.groupBy(*keys).agg(
            *[F.min(c).alias(f"_c_{c}") for c in cols], *[(F.max(c) - F.min(c)).alias(f"_s_{c}") for c in cols]
        )
    elif method == "robust":
        stats = None
        for c in cols:
            q = exact_quantiles(df, keys, c, [0.25, 0.5, 0.75], ["_q1", "_q2", "_q3"]).select(
                *keys, F.col("_q2").alias(f"_c_{c}"), (F.col("_q3") - F.col("_q1")).alias(f"_s_{c}")
            )
            stats = q if stats is None else stats.join(q, keys, "full")
    else:
        raise ValueError(f"unknown scaling {method!r}")
    j = df.join(stats, keys, "left")
    out = []
    for c in cols:
        s = F.col(f"_s_{c}")
        s = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
        out.append(((F.col(c) - F.col(f"_c_{c}")) / s).alias(f"{c}{suffix}"))
    return j.select(*df.columns, *out)


def sanitize(df: DataFrame, col: str, out: str = "value", flag: str = "complete", drop: bool = False) -> DataFrame:
    """Missing and non-finite values become 0 with ``flag`` false; ``drop`` keeps only complete rows."""
    ok = is_finite(F.col(col))
    res = df.select("*", F.when(ok, F.col(col)).otherwise(F.lit(0.0)).alias(out), ok.alias(flag))
    return res.filter(F.col(flag)) if drop else res


# ---------------------------------------------------------------------------
# Fills along a series
# ---------------------------------------------------------------------------


def _nearest(df: DataFrame, lay: L.Layout, x: str) -> DataFrame:
    """Add structs ``_before`` and ``_after``: (idx, value) of the nearest non-NULL value at/before and at/after each row."""
    keys = list(lay.keys)
    pt = F.when(F.col(x).isNotNull(), F.struct(F.col(L.IDX).alias("i"), F.col(x).alias("v")))
    w = lay.w
    # Both directions are running frames (the second over descending positions):
    # a frame that runs to the end of the partition would be re-aggregated per row.
    desc = Window.partitionBy(*keys, L.BLK).orderBy(F.col(L.IDX).desc())
    df = df.select(
        "*",
        F.last(pt, True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_b_loc"),
        F.last(pt, True).over(desc.rowsBetween(Window.unboundedPreceding, 0)).alias("_a_loc"),
    )
    blocks = df.groupBy(*keys, L.BLK).agg(
        F.max_by(pt, F.when(pt.isNotNull(), F.col(L.IDX))).alias("_last"),
        F.min_by(pt, F.when(pt.isNotNull(), F.col(L.IDX))).alias("_first"),
    )
    wb = Window.partitionBy(*keys).orderBy(L.BLK)
    carries = blocks.select(
        *keys,
        L.BLK,
        F.last("_last", True).over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_b_car"),
        F.first("_first", True).over(wb.rowsBetween(1, Window.unboundedFollowing)).alias("_a_car"),
    )
    j = df.join(carries, [*keys, L.BLK], "left")
    return j.select(
        *df.columns,
        F.coalesce("_b_loc", "_b_car").alias("_before"),
        F.coalesce("_a_loc", "_a_car").alias("_after"),
    ).drop("_b_loc", "_a_loc")


def fill_series(df: DataFrame, keys: Sequence[str], x: str, method: str = "ffill", out: str = "value") -> DataFrame:
    """Fill NULLs of ``x`` along each series (``idx`` order).

    ``ffill``: last value at or before the row, else the first after, else 0.
    ``interpolate``: straight line in row position between the nearest values
    before and after; edges take the nearest value; a series with none gives 0.
    """
    keys = list(keys)

    def fn(f, lay):
        f = _nearest(f, lay, x)
        b, a = F.col("_before"), F.col("_after")
        if method == "ffill":
            val = F.coalesce(b["v"], a["v"], F.lit(0.0))
        elif method == "interpolate":
            span = (a["i"] - b["i"]).cast("double")
            lin = b["v"] + (a["v"] - b["v"]) * (F.col(L.IDX) - b["i"]).cast("double") / span
            val = F.when(F.col(x).isNotNull(), F.col(x)).when(b.isNotNull() & a.isNotNull(), lin).otherwise(
                F.coalesce(b["v"], a["v"], F.lit(0.0))
            )
        else:
            raise ValueError(f"unknown fill {method!r}")
        return f.withColumn(out, val).drop("_before", "_after")

    return L.blocked(df, keys, fn)


# ---------------------------------------------------------------------------
# Aligned training rows
# ---------------------------------------------------------------------------

ALIGN_FEATURES = ("rsi_14", "sma_ratio_21", "volatility_20", "return_mean_20")


def model_features(bars: DataFrame) -> DataFrame:
    """symbol, ts and the four model features of every bar."""
    from panelcast.operators import statistical as ST
    from panelcast.operators import technical as TA

    tech = TA.technical_features(bars, ["sma", "rsi", "hist_volatility"], periods=(21,), keep=(L.IDX, "close"))
    return ST.statistical_features(tech, ["rolling_moments"], windows=(20,), keep=("rsi_14", "sma_ratio_21", "volatility_20"))


def aligned_dataset(bars: DataFrame, horizon: int = 1) -> DataFrame:
    """symbol, ts, idx, the four model features and the next-bar label; rows with a label only.

    ``idx`` is the row's position among the instrument's labelled rows (taken
    from the clean bar table when it carries ``label_idx``).
    """
    from panelcast.operators import forecasts as FC

    both = model_features(bars)
    if horizon == 1 and "label_idx" in bars.columns:
        labels = bars.select("symbol", "ts", "label", F.col("label_idx").alias(L.IDX))
        return both.join(labels.filter(F.col("label").isNotNull()), ["symbol", "ts"]).select("symbol", "ts", L.IDX, *ALIGN_FEATURES, "label")
    labels = FC.forward_labels(bars, horizon).select("symbol", "ts", "label").filter(F.col("label").isNotNull())
    rows = both.join(labels, ["symbol", "ts"]).select("symbol", "ts", *ALIGN_FEATURES, "label")
    return L.index_rows(rows, ["symbol"], ["ts"]).select("symbol", "ts", L.IDX, *ALIGN_FEATURES, "label")


def sequence_windows(rows: DataFrame, features: Sequence[str] = ALIGN_FEATURES, length: int = 60, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Pair each row's label with the previous ``length`` feature rows (NULL as 0), oldest first.

    Row positions are renumbered over ``rows``; the first ``length`` rows of a
    series have no window and are left out.
    """
    keys = list(keys)
    # Rows must carry dense positions ``idx`` within each series.
    idx_rows = rows if L.IDX in rows.columns else L.index_rows(rows, keys, ["ts"])
    vec = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features])

    def fn(f, lay):
        win = F.collect_list(vec).over(lay.between(-length, -1))
        return f.select("*", win.alias("window"))

    out = L.windowed(idx_rows, keys, fn, behind=length)
    return out.filter(F.col(L.IDX) >= length).select(*keys, "ts", "window", "label")


def sequence_scores(rows: DataFrame, scorer, features: Sequence[str] = ALIGN_FEATURES, length: int = 60, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Score each row's look-back window with ``scorer`` (a Column function of the window array).

    Rows without a full window (the first ``length`` of a series) get NULL.
    """
    keys = list(keys)
    idx_rows = rows if L.IDX in rows.columns else L.index_rows(rows, keys, ["ts"])
    vec = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features])

    def fn(f, lay):
        win = F.collect_list(vec).over(lay.between(-length, -1))
        return f.select("*", win.alias("_window"))

    out = L.windowed(idx_rows, keys, fn, behind=length)
    return out.select(*keys, "ts", F.when(F.col(L.IDX) >= length, scorer(F.col("_window"))).alias("prediction"))


def mean_of_feature(position: int) -> "callable":
    """A test scorer: the mean of one feature over the window's rows."""

    def score(window: Column) -> Column:
        s = F.aggregate(window, F.lit(0.0), lambda acc, row: acc + row[position])
        return s / F.size(window)

    return score


def fill_columns(df: DataFrame, keys: Sequence[str], cols: Sequence[str], method: str = "ffill") -> DataFrame:
    """Fill each column along ``idx`` within each group; NULL stays only for all-NULL groups.

    ``ffill`` takes the last value before a gap, at the start of a group the
    first one. ``interpolate`` draws a straight line between the nearest values
    on either side, and takes the nearest one at the ends of a group.

    Within a block the nearest values come from cumulative windows; across
    blocks from a table with one row per block holding each column's last and
    first non-NULL value.
    """
    if method not in ("ffill", "interpolate"):
        raise ValueError(f"unknown fill {method!r}")
    keys = list(keys)
    cols = list(cols)
    line = method == "interpolate"
    known = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("v"), F.col(L.IDX).alias("i"))) if line else F.col(c)

    def value(i: int, c: str) -> Column:
        before, after = F.coalesce(f"_fb_{i}", f"_cb_{i}"), F.coalesce(f"_fa_{i}", f"_ca_{i}")
        if not line:
            return F.coalesce(before, after)
        share = (F.col(L.IDX) - before["i"]) / (after["i"] - before["i"])
        return F.coalesce(F.col(c), before["v"] + (after["v"] - before["v"]) * share, before["v"], after["v"])

    def fn(f, lay):
        w = lay.w
        desc = Window.partitionBy(*keys, L.BLK).orderBy(F.col(L.IDX).desc())
        before = {c: F.last(known(c), True).over(w.rowsBetween(Window.unboundedPreceding, 0)) for c in cols}
        after = {c: F.last(known(c), True).over(desc.rowsBetween(Window.unboundedPreceding, 0)) for c in cols}
        f = f.select("*", *[e.alias(f"_fb_{i}") for i, e in enumerate(before.values())], *[e.alias(f"_fa_{i}") for i, e in enumerate(after.values())])
        i_of = F.col(L.IDX)
        blocks = f.groupBy(*keys, L.BLK).agg(
            *[F.max_by(known(c), F.when(F.col(c).isNotNull(), i_of)).alias(f"_bl_{i}") for i, c in enumerate(cols)],
            *[F.min_by(known(c), F.when(F.col(c).isNotNull(), i_of)).alias(f"_bf_{i}") for i, c in enumerate(cols)],
        )
        wb = Window.partitionBy(*keys).orderBy(L.BLK)
        carries = blocks.select(
            *keys, L.BLK,
            *[F.last(f"_bl_{i}", True).over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_cb_{i}") for i in range(len(cols))],
            *[F.first(f"_bf_{i}", True).over(wb.rowsBetween(1, Window.unboundedFollowing)).alias(f"_ca_{i}") for i in range(len(cols))],
        )
        j = L.join_on(f, carries, [*keys, L.BLK], "left")
        filled = [value(i, c).alias(c) for i, c in enumerate(cols)]
        others = [c for c in f.columns if c not in cols and not c.startswith(("_fb_", "_fa_"))]
        return j.select(*others, *filled)

    return L.blocked(df, keys, fn)
