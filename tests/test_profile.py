"""Resampled equity and rolling performance of returns."""

from helpers import assert_frames_close, bars_frame

from panelcast.operators import prepare as P
from panelcast.operators import profile as PR


def test_resampled_equity_is_the_same_for_short_and_long_series(spark, block_rows):
    closes = [100.0 + (i * 37) % 11 for i in range(60)]
    returns = P.bar_returns(bars_frame(spark, closes).unionByName(bars_frame(spark, closes[:25], symbol="S")))
    whole = PR.resampled_equity(returns, paths=40, steps=12).toPandas()
    assert len(whole) == 2 * 12
    block_rows(30)  # T now has more values than a block, S has not
    cut = PR.resampled_equity(returns, paths=40, steps=12)
    assert_frames_close(whole, cut.toPandas(), ["symbol", "step"])
    joins = [line for line in cut._jdf.queryExecution().executedPlan().toString().split("\n") if "Join [" in line and "_pos#" in line]
    assert joins and not any("Broadcast" in line for line in joins)


def test_rolling_performance_reads_each_row_once(spark):
    returns = P.bar_returns(bars_frame(spark, [100.0, 101.0, 99.0, 102.0, 102.0]))
    found = PR.rolling_performance(returns, window=3)
    passes = found._jdf.queryExecution().optimizedPlan().toString().split("Window [")[1:]
    assert len(passes) == 1 and "lag(" in passes[0]  # the returns themselves
    rows = found.orderBy("ts").toPandas()
    r = rows["r"]
    assert rows["rolling_return"].isna().tolist() == [True] * 3 + [False] * 2
    assert abs(rows["rolling_return"][4] - r[2:].mean() * 252) < 1e-9
    assert abs(rows["rolling_volatility"][4] - r[2:].std() * 252**0.5) < 1e-9


def test_missing_values_are_counted_by_key_and_column(spark):
    rows = [("A", 1.0, None), ("A", float("nan"), 2.0), ("B", 1.0, 2.0), (None, float("inf"), None), ("A", 3.0, 4.0), (None, 1.0, None)]
    found = PR.null_profile(spark.createDataFrame(rows, "symbol string, x double, y double"), ["x", "y"])
    assert {(r["symbol"], r["feature"]): (round(r["null_share"], 3), r["flagged"], r["complete_rows"]) for r in found.collect()} == {
        ("A", "x"): (0.333, False, 1), ("A", "y"): (0.333, False, 1), ("B", "x"): (0.0, False, 1), ("B", "y"): (0.0, False, 1),
        (None, "x"): (0.5, False, 0), (None, "y"): (1.0, True, 0)}
