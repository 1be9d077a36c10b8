"""Vectorised backtests of forecasts against clean bars, and their risk metrics.

A backtest is a join and column arithmetic, not an event loop: forecasts are
inner-joined to bars, positions are sized from the forecasts, the strategy's
net return pays trading costs on position changes, and equity compounds the
net returns. Series are ``(model_name, symbol)`` (or any ``keys``); each is
numbered by position, cut into blocks, and running products and peaks carry
across blocks, so one long series never sits in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import EPS, clip, div
from panelcast.functions.quantiles import exact_quantiles
from panelcast.operators.models import join_parameters
from panelcast.plans import layout as L
from panelcast.session import cut_lineage, stored

CAPITAL = 100_000.0
COST_BPS = 10.0
SLIPPAGE_BPS = 5.0
POSITION_CAP = 1.0
RISK_FREE = 0.02
PERIODS = 252


def positions(preds: DataFrame, keys: Sequence[str] = ("model_name", "symbol"), cap: float = POSITION_CAP) -> DataFrame:
    """Position = p / (3 d), d the sample deviation of the series' predictions (raw p if d is not positive), clipped.

    ``preds`` has keys, ts and ``prediction`` (NULL rows are dropped). The
    deviation uses the whole series, as the original rule does; it is a
    grouped aggregate joined back by key.
    """
    keys = list(keys)
    p = preds.filter(F.col("prediction").isNotNull())
    d = p.groupBy(*keys).agg(F.stddev_samp("prediction").alias("_d"))
    j = join_parameters(p, d, keys, 1)
    raw = F.when(F.col("_d") > 0, F.col("prediction") / (3.0 * F.col("_d"))).otherwise(F.col("prediction"))
    return j.select(*keys, "ts", "prediction", clip(raw, -cap, cap).alias("position"))


def ledger(
    pos: DataFrame,
    bars: DataFrame,
    keys: Sequence[str] = ("model_name", "symbol"),
    cost_bps: float = COST_BPS,
    slippage_bps: float = SLIPPAGE_BPS,
    capital: float = CAPITAL,
    with_drawdown: bool = False,
) -> DataFrame:
    """Per-bar ledger: keys, ts, idx, position, r, net, equity, benchmark_equity, trade.

    ``pos`` has keys (including ``symbol``), ts, position; ``bars`` has
    symbol, ts, close. r is the close's return from the previous aligned
    row (0 on the first row and after a zero close); net is the previous
    position times r less the traded size times (cost + slippage); the first
    row pays nothing. With ``with_drawdown`` the ledger also carries the
    running drawdown and the length of the current run below a peak.
    """
    keys = list(keys)
    cost = (cost_bps + slippage_bps) / 10_000.0
    aligned = pos.join(bars.select("symbol", "ts", "close"), on=["symbol", "ts"], how="inner")
    # Numbering reads its rows twice; the forecasts should be cleaned and joined once.
    indexed = L.index_rows(stored(aligned, "aligned_positions"), keys, ["ts"])

    def lags(f, lay):
        W = L.WindowCols(lay)
        pc, pp = W.lag(F.col("close")), W.lag(F.col("position"))
        f = W.apply(f)
        first = F.col(L.IDX) == 0
        r = F.when(first, F.lit(0.0)).otherwise(F.coalesce(div(F.col("close"), pc) - 1, F.lit(0.0)))
        net = F.when(first, F.lit(0.0)).otherwise(pp * r - F.abs(F.col("position") - pp) * cost)
        trade = F.when(first, F.lit(False)).otherwise(F.col("position") != pp)
        return L.WindowCols.drop(f.select("*", r.alias("r"), net.alias("net"), trade.alias("trade")))

    led = stored(L.windowed(indexed, keys, lags, behind=1), "ledger")

    def grow(f, lay):
        f = L.running(f, lay, {"_cum": ("product", 1.0 + F.col("net")), "_bcum": ("product", 1.0 + F.col("r"))})
        if with_drawdown:
            f = L.running(f, lay, {"_peak": ("max", F.col("_cum"))})
            dd = F.coalesce(div(F.col("_cum") - F.col("_peak"), F.col("_peak")), F.lit(0.0))
            f = f.withColumn("drawdown", dd)
            f = L.running(f, lay, {"_last_ok": ("max", F.when(F.col("drawdown") >= 0, F.col(L.IDX)))})
            run = F.col(L.IDX) - F.coalesce(F.col("_last_ok"), F.lit(-1))
            f = f.withColumn("dd_run", F.when(F.col("drawdown") < 0, run).otherwise(F.lit(0)).cast("long"))
        return f

    led = L.blocked(led, keys, grow)
    out = [*keys, "ts", L.IDX, "position", "r", "net", (F.lit(capital) * F.col("_cum")).alias("equity"),
           (F.lit(capital) * F.col("_bcum")).alias("benchmark_equity"), "trade"]
    if with_drawdown:
        out += ["drawdown", "dd_run"]
    return led.select(*out)


def drawdowns(returns: DataFrame, keys: Sequence[str], value: str = "net") -> DataFrame:
    """Running drawdown of compounded returns (peak from the first compounded value) and run lengths below a peak.

    Against a peak of zero, after a first return of -1, there is no drawdown.
    """
    keys = list(keys)
    if L.IDX not in returns.columns:
        returns = L.index_rows(returns, keys, ["ts"])
    returns = cut_lineage(returns)

    def fn(f, lay):
        f = L.running(f, lay, {"_cum": ("product", 1.0 + F.col(value))})
        f = L.running(f, lay, {"_peak": ("max", F.col("_cum"))})
        f = f.withColumn("drawdown", F.coalesce(div(F.col("_cum") - F.col("_peak"), F.col("_peak")), F.lit(0.0)))
        f = L.running(f, lay, {"_last_ok": ("max", F.when(F.col("drawdown") >= 0, F.col(L.IDX)))})
        run = F.col(L.IDX) - F.coalesce(F.col("_last_ok"), F.lit(-1))
        return f.withColumn("dd_run", F.when(F.col("drawdown") < 0, run).otherwise(F.lit(0)).cast("long"))

    return L.blocked(returns, keys, fn)


def daily_portfolio(ledger: DataFrame, keys: Sequence[str] = ("model_name",), capital: float = CAPITAL) -> DataFrame:
    """One equal-weight portfolio of all symbols: keys, ts (the day's start), n_symbols, net, equity, drawdown and dd_run.

    A day's return is the plain mean of the returns that the symbols with rows
    that day made over it; capital is spread anew every day at no extra cost.
    Days without rows are left out.
    """
    keys = list(keys)
    day = F.date_trunc("day", "ts").cast("timestamp_ntz").alias("ts")
    each = ledger.groupBy(*keys, "symbol", day).agg((F.product(1.0 + F.col("net")) - 1).alias("_x"))
    days = each.groupBy(*keys, "ts").agg(F.count(F.lit(1)).alias("n_symbols"), F.avg("_x").alias("net"))
    grown = drawdowns(days, keys)
    return grown.select(*keys, "ts", L.IDX, "n_symbols", "net", (F.lit(capital) * F.col("_cum")).alias("equity"), "drawdown", "dd_run")


RISK_COLUMNS = [
    "total_return", "annualized_return", "annualized_volatility", "sharpe_ratio", "sortino_ratio",
    "calmar_ratio", "max_drawdown", "max_drawdown_duration", "var_95", "cvar_95", "win_rate",
    "profit_factor", "skewness", "kurtosis",
]


def risk_report(
    returns: DataFrame,
    keys: Sequence[str],
    value: str = "net",
    rf: float = RISK_FREE,
    periods: int = PERIODS,
    extra_aggs: Sequence = (),
) -> DataFrame:
    """The fourteen risk metrics of each series' returns (plus ``n`` and any extra aggregates).

    ``returns`` has keys, ts and the return column; if it lacks drawdown
    columns they are computed. All metrics are 0 for a series of fewer than
    two rows.
    """
    keys = list(keys)
    if "drawdown" not in returns.columns:
        returns = drawdowns(returns, keys, value)
    returns = cut_lineage(returns)
    x = F.col(value)
    agg = returns.groupBy(*keys).agg(
        F.count(x).alias("n"),
        F.product(1.0 + x).alias("_prod"),
        F.stddev_samp(x).alias("_sd"),
        F.stddev_samp(F.when(x < 0, x)).alias("_dsd"),
        F.count_if(x < 0).alias("_nneg"),
        F.min("drawdown").alias("_mdd"),
        F.max("dd_run").alias("_mdur"),
        F.count_if(x > 0).alias("_npos"),
        F.sum(F.when(x > 0, x).otherwise(F.lit(0.0))).alias("_gain"),
        F.sum(F.when(x < 0, x).otherwise(F.lit(0.0))).alias("_lossum"),
        F.skewness(x).alias("_g1"),
        F.kurtosis(x).alias("_g2"),
        F.max(x).alias("_max"),
        F.min(x).alias("_min"),
        *extra_aggs,
    )
    q = exact_quantiles(returns, keys, value, [0.05], ["_var"])
    agg = agg.join(q.drop("n"), keys, "left")
    cv = returns.join(q.select(*keys, "_var"), keys).groupBy(*keys).agg(F.avg(F.when(x <= F.col("_var"), x)).alias("_cvar"))
    agg = agg.join(cv, keys, "left")

    n = F.col("n").cast("double")
    total = F.col("_prod") - 1
    base = F.lit(1.0) + total
    annual = F.when(base >= 0, F.pow(base, F.lit(float(periods)) / n) - 1)
    vol = F.col("_sd") * math.sqrt(periods)
    down = F.when(F.col("_nneg") == 0, F.lit(EPS)).when(F.col("_nneg") == 1, F.lit(None)).otherwise(F.col("_dsd") * math.sqrt(periods))
    const = F.col("_max") == F.col("_min")
    skew = F.when(n < 3, F.lit(None)).when(const, F.lit(0.0)).otherwise(F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n < 4, F.lit(None)).when(const, F.lit(0.0)).otherwise(((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    m = {
        "total_return": total,
        "annualized_return": annual,
        "annualized_volatility": vol,
        "sharpe_ratio": div(annual - rf, vol + EPS),
        "sortino_ratio": div(annual - rf, down + EPS),
        "calmar_ratio": div(annual, F.abs(F.col("_mdd")) + EPS),
        "max_drawdown": F.col("_mdd"),
        "max_drawdown_duration": F.col("_mdur").cast("long"),
        "var_95": F.col("_var"),
        "cvar_95": F.col("_cvar"),
        "win_rate": F.col("_npos") / n,
        "profit_factor": div(F.col("_gain"), F.abs(F.col("_lossum")) + EPS),
        "skewness": skew,
        "kurtosis": kurt,
    }
    short = F.col("n") < 2
    cols = [F.when(short, F.lit(0).cast(e_type(k))).otherwise(e).alias(k) for k, e in m.items()]
    extra = [c for c in agg.columns if not c.startswith("_") and c not in keys and c != "n"]
    return agg.select(*keys, "n", *cols, *extra)


def e_type(name: str) -> str:
    return "long" if name == "max_drawdown_duration" else "double"


def rank_within(df: DataFrame, part: Sequence[str], order, name: str = "rank", method: str = "row_number") -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    fn = F.row_number() if method == "row_number" else F.rank()
    return df.withColumn(name, fn.over(w).cast("int"))
