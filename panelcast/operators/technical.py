"""Technical indicators over clean bars (89 columns in six groups).

Input: clean bars with ``keys`` (default ``symbol``), ``ts``, the five bar
values and ``idx``, the bar's 0-based position within its series. Every
indicator counts bars, not elapsed time, and is causal.

Series are cut into blocks, each with a copy of the rows before it that its
windows and exponential averages look back on, so a series of any length is
spread over many tasks (``panelcast.plans.layout``). Each block is sorted once;
all windows then come from passes over its rows (``panelcast.plans.trailing``).
Running sums (on-balance volume, accumulation-distribution) are carried over
from earlier blocks by a table with one row per block.

Warm-up rows are NULL; a window statistic is NULL unless its whole window is
present.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import EPS, div, safe_log, safe_sqrt
from panelcast.plans import layout as L
from panelcast.plans.trailing import Trailing, memory, ordered

PERIODS = (7, 14, 21, 50, 100, 200)

GROUPS = {
    "trend": ("sma", "ema", "macd", "adx", "ichimoku"),
    "momentum": ("rsi", "stochastic", "williams_r", "roc", "cci", "mfi"),
    "volatility": ("bollinger", "atr", "hist_volatility", "garman_klass"),
    "volume": ("volume_sma", "obv", "vwap", "ad_line"),
    "price": ("returns", "range_distance", "candle_shape"),
    "pattern": ("candle_direction", "gaps", "swing_counts"),
}
INDICATORS = tuple(i for g in GROUPS.values() for i in g)


def indicator_columns(name: str, periods: Sequence[int] = PERIODS) -> list[str]:
    """Output column names of one indicator, in output order."""
    if name == "sma":
        return [c for p in periods for c in (f"sma_{p}", f"sma_ratio_{p}")]
    if name == "ema":
        return [c for p in periods for c in (f"ema_{p}", f"ema_ratio_{p}")]
    fixed = {
        "macd": ["macd", "macd_signal", "macd_histogram"],
        "adx": ["adx_14"],
        "ichimoku": ["tenkan_sen", "kijun_sen", "ichimoku_diff"],
        "rsi": ["rsi_7", "rsi_14", "rsi_21"],
        "stochastic": ["stoch_k_14", "stoch_d_14", "stoch_k_21", "stoch_d_21"],
        "williams_r": ["williams_r_14", "williams_r_21"],
        "roc": ["roc_5", "roc_10", "roc_20"],
        "cci": ["cci_14", "cci_20"],
        "mfi": ["mfi_14"],
        "bollinger": ["bb_upper_20", "bb_lower_20", "bb_width_20", "bb_position_20"],
        "atr": ["atr_7", "atr_ratio_7", "atr_14", "atr_ratio_14", "atr_21", "atr_ratio_21"],
        "hist_volatility": ["volatility_10", "volatility_20", "volatility_60"],
        "garman_klass": ["gk_volatility_20"],
        "volume_sma": ["volume_sma_10", "volume_ratio_10", "volume_sma_20", "volume_ratio_20", "volume_sma_50", "volume_ratio_50"],
        "obv": ["obv", "obv_sma_20"],
        "vwap": ["vwap_20", "vwap_ratio_20"],
        "ad_line": ["ad_line"],
        "returns": ["return_1d", "return_2d", "return_5d", "return_10d", "return_20d", "log_return_1d"],
        "range_distance": ["dist_high_20", "dist_low_20", "dist_high_50", "dist_low_50"],
        "candle_shape": ["body_ratio", "upper_shadow_ratio", "lower_shadow_ratio"],
        "candle_direction": ["consecutive_green"],
        "gaps": ["gap_up", "gap_down"],
        "swing_counts": ["higher_high", "lower_low"],
    }
    return list(fixed[name])


def technical_columns(indicators: Iterable[str] = INDICATORS, periods: Sequence[int] = PERIODS) -> list[str]:
    return [c for i in indicators for c in indicator_columns(i, periods)]


def group_of(column: str, periods: Sequence[int] = PERIODS) -> str:
    for group, names in GROUPS.items():
        for ind in names:
            if column in indicator_columns(ind, periods):
                return group
    raise KeyError(column)


def _lookback(ind: set[str], periods: Sequence[int]) -> int:
    """Rows of history the window stage needs before a block's first row."""
    need = {
        "sma": max(periods) - 1,
        "ema": memory(2.0 / (max(periods) + 1)),
        "macd": memory(2.0 / 27) + memory(2.0 / 10),
        "rsi": memory(1.0 / 21) + 1,
        "ad_line": 1,
        "adx": 27,
        "ichimoku": 25,
        "stochastic": 22,
        "williams_r": 20,
        "roc": 20,
        "cci": 19,
        "mfi": 14,
        "bollinger": 19,
        "atr": 21,
        "hist_volatility": 60,
        "garman_klass": 19,
        "volume_sma": 49,
        "obv": 20,
        "vwap": 19,
        "returns": 20,
        "range_distance": 49,
        "candle_direction": 4,
        "gaps": 1,
        "swing_counts": 5,
    }
    return max([need.get(i, 0) for i in ind] + [0])


def _mask(idx: Column, warm: int, value: Column) -> Column:
    """NULL on the first ``warm`` rows of a series."""
    return F.when(idx >= F.lit(warm), value) if warm > 0 else value


def _carried(df: DataFrame, lay: L.Layout, steps: dict[str, str]) -> DataFrame:
    """Add to each row the sum of every step up to the first row of its block's frame, as ``steps`` names it.

    That row's own step is included if the series has earlier rows: its frame doesn't know it.
    """
    part = F.floor((F.col(L.IDX) + lay.halo - 1) / lay.block_rows).alias(L.BLK)
    sums = df.where(~F.col(L.HALO)).groupBy(*lay.keys, part).agg(*[F.sum(step).alias(name) for step, name in steps.items()])
    earlier = Window.partitionBy(*lay.keys).orderBy(L.BLK).rowsBetween(Window.unboundedPreceding, -1)
    carries = sums.select(*lay.keys, L.BLK, *[F.sum(name).over(earlier).alias(name) for name in steps.values()])
    # One row for each block but the first of a series: fewer than rows / block_rows.
    carries = F.broadcast(carries.where(F.col(L.BLK) > 0))
    return L.join_on(df, carries, [*lay.keys, L.BLK], "left").fillna(0.0, list(steps.values()))


def _window_stage(df: DataFrame, lay: L.Layout, ind: set[str], periods: Sequence[int]) -> DataFrame:
    df = ordered(df, lay.keys)
    orig = list(df.columns)
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    W, t = L.WindowCols(lay), Trailing()

    # Layer 1: previous-row values and the per-row helpers later windows read.
    prev_c, prev_h, prev_l = W.lag(c), W.lag(h), W.lag(lo)
    tp = (h + lo + c) / 3.0
    if "mfi" in ind:
        prev_tp = W.lag(tp)
    if "roc" in ind or "returns" in ind:
        lags = {p: W.lag(c, p) for p in (2, 5, 10, 20)}
        lags[1] = prev_c
    df = W.apply(df)
    helpers: dict[str, Column] = {}
    if ind & {"cci", "vwap"}:
        helpers["_tp"] = tp
    if "vwap" in ind:
        helpers["_tpv"] = tp * v
    if "hist_volatility" in ind:
        helpers["_r"] = div(c, prev_c) - 1
    if ind & {"adx", "atr"}:
        helpers["_tr"] = F.greatest(h - lo, F.abs(h - prev_c), F.abs(lo - prev_c))
    if "adx" in ind:
        u = h - prev_h
        d = prev_l - lo
        helpers["_pdm"] = F.when((u > d) & (u > 0), u).otherwise(F.lit(0.0))
        helpers["_mdm"] = F.when((d >= u) & (d > 0), d).otherwise(F.lit(0.0))
    if "mfi" in ind:
        flow = tp * v
        helpers["_pos_flow"] = F.when(tp > prev_tp, flow).otherwise(F.lit(0.0))
        helpers["_neg_flow"] = F.when(tp <= prev_tp, flow).otherwise(F.lit(0.0))
    if "garman_klass" in ind:
        helpers["_gk_a"] = F.pow(safe_log(div(h, lo + EPS)), 2)
        helpers["_gk_b"] = F.pow(safe_log(div(c, o + EPS)), 2)
    if "candle_direction" in ind:
        helpers["_up"] = F.signum(c - o)
    if ind & {"rsi", "obv"}:
        chg = c - prev_c
    if "rsi" in ind:
        helpers["_gain"] = F.when(chg > 0, chg).otherwise(F.lit(0.0))
        helpers["_loss"] = F.when(chg < 0, -chg).otherwise(F.lit(0.0))
    if "obv" in ind:
        helpers["_obv_step"] = v * F.signum(chg)
    if "ad_line" in ind:
        step = v * div((c - lo) - (h - c), h - lo + EPS)
        helpers["_ad_step"] = F.when(prev_c.isNotNull() | (F.col(L.IDX) == 0), step)
    if "swing_counts" in ind:
        helpers["_hh"] = F.when(h > prev_h, F.lit(1.0)).otherwise(F.lit(0.0))
        helpers["_ll"] = F.when(lo < prev_l, F.lit(1.0)).otherwise(F.lit(0.0))
    if "gaps" in ind:
        helpers["gap_up"] = F.when(o > prev_c, F.lit(1.0)).otherwise(F.lit(0.0))
        helpers["gap_down"] = F.when(o < prev_c, F.lit(1.0)).otherwise(F.lit(0.0))
    if "returns" in ind:
        for p in (1, 2, 5, 10, 20):
            helpers[f"return_{p}d"] = div(c, lags[p]) - 1
        helpers["log_return_1d"] = safe_log(div(c, prev_c))
    if "roc" in ind:
        for p in (5, 10, 20):
            helpers[f"roc_{p}"] = 100.0 * (div(c, lags[p]) - 1)
    df = L.WindowCols.drop(df.select("*", *[e.alias(n) for n, e in helpers.items()]))

    sums = {f"_{i}_step": f"_{i}_before" for i in ("obv", "ad") if f"_{i}_step" in helpers}
    if sums:
        df = _carried(df, lay, sums)

    # Layer 2: averages, sums and trailing windows whose results other windows read.
    early: dict[str, Column] = {}
    if "macd" in ind:
        early["macd"] = t.average("close", 2.0 / 13) - t.average("close", 2.0 / 27)
    if "obv" in ind:
        early["obv"] = F.when(F.col(L.IDX) > 0, F.col("_obv_before") + t.running("_obv_step"))
    if "adx" in ind:
        atr = t("mean", "_tr", 14)
        dip, dim = 100.0 * div(t("mean", "_pdm", 14), atr + EPS), 100.0 * div(t("mean", "_mdm", 14), atr + EPS)
        early["_dx"] = 100.0 * div(F.abs(dip - dim), dip + dim + EPS)
    if "stochastic" in ind:
        for p in (14, 21):
            low = t("min", "low", p)
            early[f"stoch_k_{p}"] = 100.0 * div(c - low, t("max", "high", p) - low + EPS)
    if early:
        before = df.columns
        df = t.apply(df).select(*before, *[e.alias(n) for n, e in early.items()])

    # Layer 3: all other trailing windows.
    out: dict[str, Column] = {}
    if "sma" in ind:
        for p in periods:
            sma = t("mean", "close", p)
            out[f"sma_{p}"] = sma
            out[f"sma_ratio_{p}"] = div(c, sma)
    if "ema" in ind:
        for p in periods:
            ema = t.average("close", 2.0 / (p + 1))
            out[f"ema_{p}"] = ema
            out[f"ema_ratio_{p}"] = div(c, ema)
    if "macd" in ind:
        signal = t.average("macd", 2.0 / 10)
        out["macd_signal"], out["macd_histogram"] = signal, F.col("macd") - signal
    if "rsi" in ind:
        for p in (7, 14, 21):
            rs = div(t.average("_gain", 1.0 / p, from_zero=True), t.average("_loss", 1.0 / p, from_zero=True) + EPS)
            out[f"rsi_{p}"] = _mask(F.col(L.IDX), p - 1, F.lit(100.0) - div(F.lit(100.0), F.lit(1.0) + rs))
    if "ad_line" in ind:
        out["ad_line"] = F.col("_ad_before") + t.running("_ad_step")
    if "adx" in ind:
        out["adx_14"] = t("mean", "_dx", 14)
    if "ichimoku" in ind:
        ten = (t("max", "high", 9) + t("min", "low", 9)) / 2.0
        kij = (t("max", "high", 26) + t("min", "low", 26)) / 2.0
        out["tenkan_sen"], out["kijun_sen"], out["ichimoku_diff"] = ten, kij, ten - kij
    if "stochastic" in ind:
        for p in (14, 21):
            out[f"stoch_d_{p}"] = t("mean", f"stoch_k_{p}", 3)
    if "williams_r" in ind:
        for p in (14, 21):
            top = t("max", "high", p)
            out[f"williams_r_{p}"] = -100.0 * div(top - c, top - t("min", "low", p) + EPS)
    if "cci" in ind:
        for p in (14, 20):
            out[f"cci_{p}"] = div(F.col("_tp") - t("mean", "_tp", p), 0.015 * t("mean_distance", "_tp", p) + EPS)
    if "mfi" in ind:
        pos, neg = t("sum", "_pos_flow", 14), t("sum", "_neg_flow", 14)
        out["mfi_14"] = F.lit(100.0) - div(F.lit(100.0), 1.0 + div(pos, neg + EPS))
    if "bollinger" in ind:
        m, s = t("mean", "close", 20), t("std", "close", 20)
        up, dn = m + 2.0 * s, m - 2.0 * s
        out["bb_upper_20"], out["bb_lower_20"] = up, dn
        out["bb_width_20"] = div(4.0 * s, m + EPS)
        out["bb_position_20"] = div(c - dn, up - dn + EPS)
    if "atr" in ind:
        for p in (7, 14, 21):
            a = t("mean", "_tr", p)
            out[f"atr_{p}"] = a
            out[f"atr_ratio_{p}"] = div(a, c + EPS)
    if "hist_volatility" in ind:
        for p in (10, 20, 60):
            out[f"volatility_{p}"] = t("std", "_r", p) * math.sqrt(252.0)
    if "garman_klass" in ind:
        out["gk_volatility_20"] = safe_sqrt(0.5 * t("mean", "_gk_a", 20) - (2.0 * math.log(2.0) - 1.0) * t("mean", "_gk_b", 20))
    if "volume_sma" in ind:
        for p in (10, 20, 50):
            m = t("mean", "volume", p)
            out[f"volume_sma_{p}"] = m
            out[f"volume_ratio_{p}"] = div(v, m + EPS)
    if "obv" in ind:
        out["obv_sma_20"] = t("mean", "obv", 20)
    if "vwap" in ind:
        vw = div(t("sum", "_tpv", 20), t("sum", "volume", 20) + EPS)
        out["vwap_20"] = vw
        out["vwap_ratio_20"] = div(c, vw + EPS)
    if "range_distance" in ind:
        for p in (20, 50):
            out[f"dist_high_{p}"] = div(c, t("max", "high", p) + EPS) - 1
            out[f"dist_low_{p}"] = div(c, t("min", "low", p) + EPS) - 1
    if "candle_shape" in ind:
        rng = h - lo + EPS
        out["body_ratio"] = div(F.abs(c - o), rng)
        out["upper_shadow_ratio"] = div(h - F.greatest(o, c), rng)
        out["lower_shadow_ratio"] = div(F.least(o, c) - lo, rng)
    if "candle_direction" in ind:
        out["consecutive_green"] = t("sum", "_up", 5)
    if "swing_counts" in ind:
        out["higher_high"] = t("sum", "_hh", 5)
        out["lower_low"] = t("sum", "_ll", 5)
    done = {n for n in (*helpers, *early) if not n.startswith("_")}
    base = [x for x in orig if x not in out and not x.startswith("_") or x in (L.BLK, L.HALO)]
    return t.apply(df).select(*base, *done, *[e.alias(n) for n, e in out.items()])


def technical_features(
    bars: DataFrame,
    indicators: Iterable[str] = INDICATORS,
    keys: Sequence[str] = ("symbol",),
    periods: Sequence[int] = PERIODS,
    block_rows: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bars with ``idx`` -> keys, ts, ``keep`` columns and the chosen indicators' columns."""
    ind = set(indicators)
    unknown = ind - set(INDICATORS)
    if unknown:
        raise ValueError(f"unknown indicator(s): {sorted(unknown)}")
    keys = list(keys)
    base_cols = [*keys, "ts", L.IDX, "open", "high", "low", "close", "volume"]
    extra = [k for k in keep if k not in base_cols]
    df = bars.select(*base_cols, *extra)
    df = L.windowed(df, keys, lambda f, lay: _window_stage(f, lay, ind, periods), behind=_lookback(ind, periods), block_rows=block_rows)
    ordered = [i for i in INDICATORS if i in ind]
    cols = technical_columns(ordered, periods)
    return df.select(*keys, "ts", *[k for k in keep], *cols)
