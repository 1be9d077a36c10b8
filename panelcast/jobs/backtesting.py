"""Backtest and risk jobs: forecasts turned into positions, net returns, equity and risk reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.jobs.forecasting import LATEST_FORECASTS_CTE, forecast_inputs
from panelcast.jobs.ingest import CLEAN_BARS_CTE as _CB
from panelcast.operators import backtest as BT
from panelcast.operators import forecasts as FC
from panelcast.operators import technical as TA
from panelcast.session import stored, work_path
from panelcast.sources.bars import load_indexed_bars
from panelcast.sources.tables import read_forecasts

SERIES = ["model_name", "symbol"]


def _positions(spark, data_dir) -> DataFrame:
    series = stored(FC.latest_forecasts(read_forecasts(spark, data_dir)), "latest_forecasts")
    return BT.positions(series, SERIES)


def _ledger(spark, data_dir, with_drawdown: bool = False) -> DataFrame:
    bars = load_indexed_bars(spark, data_dir)
    return BT.ledger(_positions(spark, data_dir), bars, SERIES, with_drawdown=with_drawdown)


def positions(spark, data_dir):
    """Position sizes from each model's forecasts, scaled by the series' forecast deviation and capped."""
    return _positions(spark, data_dir).select("model_name", "symbol", "ts", "position")


def net_returns(spark, data_dir):
    """Strategy returns after costs from positions and price returns."""
    return _ledger(spark, data_dir).select("model_name", "symbol", "ts", "position", "r", "net")


def equity_curve(spark, data_dir):
    """Compounded equity of each strategy and of buy-and-hold on the same bars."""
    return _ledger(spark, data_dir).select("model_name", "symbol", "ts", "equity", "benchmark_equity")


def backtest(spark, data_dir):
    """Per-bar backtest ledger of each model on each instrument."""
    return _ledger(spark, data_dir).select("model_name", "symbol", "ts", "position", "r", "net", "equity", "trade")


def _report(spark, data_dir) -> DataFrame:
    return BT.risk_report(_ledger(spark, data_dir, with_drawdown=True), SERIES)


def return_metrics(spark, data_dir):
    """Total and annualised return and annualised volatility of each strategy."""
    return _report(spark, data_dir).select(*SERIES, "n", "total_return", "annualized_return", "annualized_volatility")


def risk_ratios(spark, data_dir):
    """Sharpe, Sortino and Calmar ratios of each strategy."""
    return _report(spark, data_dir).select(*SERIES, "sharpe_ratio", "sortino_ratio", "calmar_ratio")


def drawdown(spark, data_dir):
    """Running drawdown of each strategy and its worst value."""
    led = _ledger(spark, data_dir, with_drawdown=True)
    worst = led.groupBy(*SERIES).agg(F.min("drawdown").alias("max_drawdown"))
    return led.join(worst, SERIES).select(*SERIES, "ts", "drawdown", "max_drawdown")


def drawdown_duration(spark, data_dir):
    """Longest run of bars below a previous equity peak per strategy."""
    led = _ledger(spark, data_dir, with_drawdown=True)
    return led.groupBy(*SERIES).agg(F.coalesce(F.max("dd_run"), F.lit(0)).cast("long").alias("max_drawdown_duration"))


def var_cvar(spark, data_dir):
    """Historical 5% value at risk and conditional value at risk per strategy."""
    return _report(spark, data_dir).select(*SERIES, "var_95", "cvar_95")


def win_loss(spark, data_dir):
    """Win rate and profit factor per strategy."""
    return _report(spark, data_dir).select(*SERIES, "win_rate", "profit_factor")


def risk_report(spark, data_dir):
    """All fourteen risk metrics per strategy."""
    return _report(spark, data_dir).select(*SERIES, *BT.RISK_COLUMNS)


def strategy_comparison(spark, data_dir):
    """Models ranked per instrument by Sharpe ratio after costs."""
    rep = _report(spark, data_dir)
    ranked = BT.rank_within(rep, ["symbol"], [F.col("sharpe_ratio").desc_nulls_last(), F.col("model_name")])
    return ranked.select("symbol", "model_name", "sharpe_ratio", "total_return", "max_drawdown", "rank")


def long_flat_metrics(spark, data_dir):
    """Long-or-flat rule on each model's forecasts with the same row's realised return, no costs."""
    rows = FC.realised(*forecast_inputs(spark, data_dir))
    x = rows.select(*SERIES, "ts", F.when(F.col("p") > 0, F.col("y")).otherwise(F.lit(0.0)).alias("x"))
    rep = BT.risk_report(x, SERIES, value="x")
    return rep.select(*SERIES, "n", "total_return", "sharpe_ratio", "max_drawdown", "win_rate")


def production_backtest(spark, data_dir, out_dir: str | None = None):
    """Backtest every model's latest forecasts and store the per-bar ledger and the risk report.

    Both tables are written under ``out_dir`` (default: a fresh folder under
    the session's checkpoint folder); the report is returned.
    """
    out_dir = out_dir or work_path(spark, "production_backtest")
    led = _ledger(spark, data_dir, with_drawdown=True)
    led.select(*SERIES, "ts", "position", "r", "net", "equity", "trade").write.mode("overwrite").partitionBy("model_name").parquet(
        os.path.join(out_dir, "ledger")
    )
    extra = [
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(F.col("trade")).alias("n_trades"),
        F.max_by("equity", "ts").alias("final_equity"),
    ]
    rep = BT.risk_report(led, SERIES, extra_aggs=extra)
    cols = [*SERIES, "n_bars", "n_trades", "final_equity", *BT.RISK_COLUMNS]
    rep.select(*cols).write.mode("overwrite").parquet(os.path.join(out_dir, "risk_report"))
    return spark.read.parquet(os.path.join(out_dir, "risk_report")).select(*cols)


def portfolio_backtest(spark, data_dir, out_dir: str | None = None):
    """How each model would have done if traded on all its instruments at once, in equal parts.

    The daily ledger of each model's portfolio is written under ``out_dir``
    (default: a fresh folder under the session's checkpoint folder); one row of
    risk metrics for each model is returned.
    """
    path = os.path.join(out_dir or work_path(spark, "portfolio_backtest"), "daily_ledger")
    ledger = _ledger(spark, data_dir)
    BT.daily_portfolio(ledger).write.mode("overwrite").parquet(path)
    extra = [F.count(F.lit(1)).alias("n_days"), F.max_by("equity", "ts").alias("final_equity")]
    report = BT.risk_report(spark.read.parquet(path), ["model_name"], extra_aggs=extra)
    held = ledger.groupBy("model_name").agg(F.countDistinct("symbol").alias("n_symbols"))
    return report.join(held, "model_name").select("model_name", "n_days", "n_symbols", "final_equity", *BT.RISK_COLUMNS)


def sma_signal_backtest(spark, data_dir):
    """Backtest a 21-bar moving-average signal per instrument and rank instruments by Sharpe."""
    bars = load_indexed_bars(spark, data_dir)
    feats = TA.technical_features(bars, ["sma"], periods=(21,))
    preds = feats.filter(F.col("sma_21").isNotNull() & (F.col("sma_21") != 0)).select(
        "symbol", "ts", (F.col("sma_ratio_21") - 1).alias("prediction")
    )
    pos = BT.positions(preds, ["symbol"])
    led = BT.ledger(pos, bars, ["symbol"], with_drawdown=True)
    extra = [F.count_if(F.col("trade")).alias("n_trades")]
    rep = BT.risk_report(led, ["symbol"], extra_aggs=extra).filter(F.col("n") >= 2)
    ranked = BT.rank_within(rep, [], [F.col("sharpe_ratio").desc()], name="rank_sharpe", method="rank")
    return ranked.select("symbol", "sharpe_ratio", "total_return", "max_drawdown", "n_trades", "rank_sharpe")


# DuckDB SQL stating the expected results (test oracles). The builders take
# the name of a relation with keys, ts and prediction.


def _ledger_sql(preds: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"p.{c} = b.{c}" for c in ["symbol", "ts"])
    return f"""pos AS (
  SELECT {k}, ts, greatest(-1.0, least(1.0, CASE WHEN stddev_samp(prediction) OVER (PARTITION BY {k}) > 0
      THEN prediction / (3 * stddev_samp(prediction) OVER (PARTITION BY {k})) ELSE prediction END)) AS position
  FROM {preds} WHERE prediction IS NOT NULL),
aligned AS (SELECT p.*, b.close FROM pos p JOIN clean_bars b ON {on}),
lagged AS (
  SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY ts) AS rn, lag(close) OVER (PARTITION BY {k} ORDER BY ts) AS pc,
         lag(position) OVER (PARTITION BY {k} ORDER BY ts) AS pp FROM aligned),
ledger0 AS (
  SELECT {k}, ts, rn, position,
    CASE WHEN rn = 1 THEN 0.0 ELSE coalesce(close / NULLIF(pc, 0) - 1, 0.0) END AS r,
    CASE WHEN rn = 1 THEN 0.0 ELSE pp * coalesce(close / NULLIF(pc, 0) - 1, 0.0) - abs(position - pp) * 0.0015 END AS net,
    CASE WHEN rn = 1 THEN false ELSE position <> pp END AS trade
  FROM lagged),
ledger AS (
  SELECT *, 100000 * product(1 + net) OVER (PARTITION BY {k} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity,
    100000 * product(1 + r) OVER (PARTITION BY {k} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS benchmark_equity
  FROM ledger0),
dd AS (
  SELECT *, (equity - max(equity) OVER (PARTITION BY {k} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
            / max(equity) OVER (PARTITION BY {k} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drawdown
  FROM ledger),
runs AS (
  SELECT *, count(*) FILTER (WHERE drawdown >= 0) OVER (PARTITION BY {k} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM dd)"""


def _risk_sql(keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""dur AS (SELECT {k}, max(c) AS mdur FROM (SELECT {k}, grp, count(*) FILTER (WHERE drawdown < 0) AS c FROM runs GROUP BY {k}, grp) GROUP BY {k}),
q AS (SELECT {k}, quantile_cont(net, 0.05) AS var95 FROM ledger GROUP BY {k}),
agg AS (
  SELECT {k}, count(*) AS n, product(1 + net) - 1 AS total, stddev_samp(net) * sqrt(252) AS vol,
    count(*) FILTER (WHERE net < 0) AS nneg, stddev_samp(net) FILTER (WHERE net < 0) * sqrt(252) AS dsd,
    min(drawdown) AS mdd, count(*) FILTER (WHERE net > 0) AS npos,
    coalesce(sum(net) FILTER (WHERE net > 0), 0) AS gains, coalesce(sum(net) FILTER (WHERE net < 0), 0) AS losses,
    count(*) FILTER (WHERE trade) AS n_trades, arg_max(equity, ts) AS final_equity
  FROM runs GROUP BY {k}),
cv AS (SELECT l.{keys[0]}{''.join(f', l.{c}' for c in keys[1:])}, avg(l.net) AS cvar95 FROM ledger l JOIN q USING ({k}) WHERE l.net <= q.var95 GROUP BY {k}),
m AS (
  SELECT agg.*, dur.mdur, q.var95, cv.cvar95,
    CASE WHEN 1 + total >= 0 THEN pow(1 + total, 252.0 / n) - 1 END AS annual,
    CASE WHEN nneg = 0 THEN 1e-10 WHEN nneg = 1 THEN NULL ELSE dsd END AS down
  FROM agg JOIN dur USING ({k}) JOIN q USING ({k}) LEFT JOIN cv USING ({k})),
report AS (
  SELECT {k}, n, n_trades, final_equity,
    CASE WHEN n < 2 THEN 0.0 ELSE total END AS total_return,
    CASE WHEN n < 2 THEN 0.0 ELSE annual END AS annualized_return,
    CASE WHEN n < 2 THEN 0.0 ELSE vol END AS annualized_volatility,
    CASE WHEN n < 2 THEN 0.0 ELSE (annual - 0.02) / (vol + 1e-10) END AS sharpe_ratio,
    CASE WHEN n < 2 THEN 0.0 ELSE (annual - 0.02) / (down + 1e-10) END AS sortino_ratio,
    CASE WHEN n < 2 THEN 0.0 ELSE annual / (abs(mdd) + 1e-10) END AS calmar_ratio,
    CASE WHEN n < 2 THEN 0.0 ELSE mdd END AS max_drawdown,
    (CASE WHEN n < 2 THEN 0 ELSE mdur END)::BIGINT AS max_drawdown_duration,
    CASE WHEN n < 2 THEN 0.0 ELSE var95 END AS var_95,
    CASE WHEN n < 2 THEN 0.0 ELSE cvar95 END AS cvar_95,
    CASE WHEN n < 2 THEN 0.0 ELSE npos::DOUBLE / n END AS win_rate,
    CASE WHEN n < 2 THEN 0.0 ELSE gains / (abs(losses) + 1e-10) END AS profit_factor
  FROM m)"""


_SERIES = ["model_name", "symbol"]
_FC_LEDGER = f"WITH {_CB}, {LATEST_FORECASTS_CTE}, {_ledger_sql('latest', _SERIES)}"

POSITIONS_SQL = f"WITH {LATEST_FORECASTS_CTE}, {_ledger_sql('latest', _SERIES).split('aligned AS')[0].rstrip().rstrip(',')} SELECT model_name, symbol, ts, position FROM pos"
NET_RETURNS_SQL = f"{_FC_LEDGER} SELECT model_name, symbol, ts, position, r, net FROM ledger"
EQUITY_CURVE_SQL = f"{_FC_LEDGER} SELECT model_name, symbol, ts, equity, benchmark_equity FROM ledger"
BACKTEST_SQL = f"{_FC_LEDGER} SELECT model_name, symbol, ts, position, r, net, equity, trade FROM ledger"
DRAWDOWN_SQL = f"{_FC_LEDGER} SELECT model_name, symbol, ts, drawdown, min(drawdown) OVER (PARTITION BY model_name, symbol) AS max_drawdown FROM dd"
_FC_REPORT = f"{_FC_LEDGER}, {_risk_sql(_SERIES)}"
RETURN_METRICS_SQL = f"{_FC_REPORT} SELECT model_name, symbol, n::BIGINT AS n, total_return, annualized_return, annualized_volatility FROM report"
RISK_RATIOS_SQL = f"{_FC_REPORT} SELECT model_name, symbol, sharpe_ratio, sortino_ratio, calmar_ratio FROM report"
DRAWDOWN_DURATION_SQL = f"{_FC_REPORT} SELECT model_name, symbol, max_drawdown_duration FROM report"
VAR_CVAR_SQL = f"{_FC_REPORT} SELECT model_name, symbol, var_95, cvar_95 FROM report"
WIN_LOSS_SQL = f"{_FC_REPORT} SELECT model_name, symbol, win_rate, profit_factor FROM report"

SMA_SIGNAL_BACKTEST_SQL = f"""WITH {_CB},
signal AS (
  SELECT symbol, ts, close / NULLIF(CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY ts) >= 21
      THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END, 0) - 1 AS prediction
  FROM clean_bars),
{_ledger_sql('signal', ['symbol'])}, {_risk_sql(['symbol'])}
SELECT symbol, sharpe_ratio, total_return, max_drawdown, n_trades::BIGINT AS n_trades,
  (rank() OVER (ORDER BY sharpe_ratio DESC NULLS LAST))::INT AS rank_sharpe
FROM report WHERE n >= 2"""

STRATEGY_COMPARISON_SQL = f"""{_FC_REPORT}
SELECT symbol, model_name, sharpe_ratio, total_return, max_drawdown,
  (row_number() OVER (PARTITION BY symbol ORDER BY sharpe_ratio DESC NULLS LAST, model_name))::INT AS rank FROM report"""

PRODUCTION_BACKTEST_SQL = f"""{_FC_REPORT}
SELECT model_name, symbol, n::BIGINT AS n_bars, n_trades::BIGINT AS n_trades, final_equity, total_return, annualized_return,
  annualized_volatility, sharpe_ratio, sortino_ratio, calmar_ratio, max_drawdown, max_drawdown_duration, var_95, cvar_95,
  win_rate, profit_factor,
  CASE WHEN n < 2 THEN 0.0 ELSE skew END AS skewness, CASE WHEN n < 2 THEN 0.0 ELSE kurt END AS kurtosis
FROM report JOIN (
  SELECT model_name, symbol,
    CASE WHEN count(*) < 3 THEN NULL WHEN max(net) = min(net) THEN 0.0 ELSE skewness(net) END AS skew,
    CASE WHEN count(*) < 4 THEN NULL WHEN max(net) = min(net) THEN 0.0 ELSE kurtosis(net) END AS kurt
  FROM ledger GROUP BY model_name, symbol) USING (model_name, symbol)"""


def _long_flat_sql() -> str:
    """The long-or-flat rule's returns as a ledger, fed to the risk report builder."""
    from panelcast.jobs.forecasting import REALISED_CTE

    keys = ["model_name", "symbol"]
    k = ", ".join(keys)
    ledger = f"""ledger AS (
  SELECT {k}, ts, CASE WHEN p > 0 THEN y ELSE 0.0 END AS net, false AS trade,
    100000 * product(1 + CASE WHEN p > 0 THEN y ELSE 0.0 END) OVER (PARTITION BY {k} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
  FROM realised),
dd AS (SELECT *, (equity - max(equity) OVER (PARTITION BY {k} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
        / max(equity) OVER (PARTITION BY {k} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drawdown FROM ledger),
runs AS (SELECT *, count(*) FILTER (WHERE drawdown >= 0) OVER (PARTITION BY {k} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM dd)"""
    return f"""WITH {REALISED_CTE}, {ledger}, {_risk_sql(keys)}
SELECT model_name, symbol, n::BIGINT AS n, total_return, sharpe_ratio, max_drawdown, win_rate FROM report"""


LONG_FLAT_METRICS_SQL = _long_flat_sql()
