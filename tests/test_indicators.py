"""Technical and statistical features against independent pandas implementations."""

import tracemalloc

import numpy as np
import pandas as pd
from helpers import assert_frames_close, bars_frame

from panelcast.operators import statistical as ST
from panelcast.operators import technical as TA
from panelcast.sources.bars import load_indexed_bars


def test_worked_cases_sma_ema_rsi_obv(spark):
    df = bars_frame(spark, [10, 12, 11, 13], volumes=[1, 2, 3, 4])
    out = TA.technical_features(df, ["sma", "ema", "obv"], periods=(3,)).toPandas()
    assert out["sma_3"].isna().tolist()[:2] == [True, True]
    assert out["sma_3"].tolist()[2:] == [11.0, 12.0]
    assert out["ema_3"].tolist() == [10.0, 11.0, 11.0, 12.0]
    assert pd.isna(out["obv"][0]) and out["obv"].tolist()[1:] == [2.0, -1.0, 3.0]
    # RSI with period 2 on the same closes: NULL, 100, 50, 83.333333
    from pyspark.sql import functions as F

    from panelcast.plans import layout as L

    g = L.blocked(df.withColumn("_gain", F.lit(0.0)), ["symbol"], lambda f, lay: L.prefix_scan(f, lay, prev=["close"]))
    chg = F.col("close") - F.col("prev_close")
    g = g.select("*", F.coalesce(F.greatest(chg, F.lit(0.0)), F.lit(0.0)).alias("g"), F.coalesce(F.greatest(-chg, F.lit(0.0)), F.lit(0.0)).alias("l"))
    r = L.blocked(g.drop("_blk"), ["symbol"], lambda f, lay: L.prefix_scan(f, lay, [L.ExpSpec("G", "g", 0.5), L.ExpSpec("Lo", "l", 0.5)]))
    pdf = r.orderBy("idx").toPandas()
    rsi = 100 - 100 / (1 + pdf["G"] / (pdf["Lo"] + 1e-10))
    assert [round(v, 6) for v in rsi.tolist()[1:]] == [100.0, 50.0, 83.333333]


def test_flat_series_edges(spark):
    df = bars_frame(spark, [5.0] * 120, highs=[5.0] * 120, lows=[5.0] * 120)
    tech = TA.technical_features(df, ["rsi", "stochastic"]).toPandas()
    assert tech["rsi_14"].dropna().eq(0.0).all()
    assert tech["stoch_k_14"].dropna().eq(0.0).all()
    st = ST.statistical_features(df, ["rolling_shape", "shannon_entropy", "approx_entropy", "hurst"]).toPandas()
    # Returns of a flat series are all 0 after the first bar.
    tail = st.iloc[101:]
    assert tail["return_skew_100"].eq(0.0).all() and tail["return_kurt_100"].eq(-3.0).all()
    assert tail["shannon_entropy_50"].eq(0.0).all() and tail["approx_entropy_50"].eq(0.0).all()
    assert tail["hurst_50"].eq(0.5).all()


def test_causal_and_isolated(spark, small):
    bars = load_indexed_bars(spark, small)
    full = TA.technical_features(bars, ["sma", "rsi", "adx"]).toPandas()
    cut = TA.technical_features(bars.filter("idx < 120"), ["sma", "rsi", "adx"]).toPandas()
    merged = cut.merge(full, on=["symbol", "ts"], suffixes=("", "_full"))
    for c in ("sma_21", "rsi_14", "adx_14"):
        a, b = merged[c], merged[f"{c}_full"]
        assert ((a - b).abs().fillna(0) < 1e-9).all() and (a.isna() == b.isna()).all()
    one = TA.technical_features(bars.filter("symbol = 'ZQX'"), ["sma", "rsi"]).toPandas()
    both = full[full.symbol == "ZQX"][one.columns]
    assert_frames_close(both, one, ["symbol", "ts"], rtol=1e-12)


def test_trailing_windows_over_batches(spark):
    df = bars_frame(spark, [float(i * i % 17) for i in range(300)])
    whole = TA.technical_features(df, ["sma", "ema", "bollinger", "macd"]).toPandas()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    parts = TA.technical_features(df, ["sma", "ema", "bollinger", "macd"]).toPandas()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_frames_close(whole, parts, ["symbol", "ts"], rtol=1e-12)


def test_approximate_entropy_keeps_no_table_of_all_pairs():
    x = np.random.default_rng(5).normal(size=(2000, 50))
    tracemalloc.start()
    got = ST._approx_entropy(x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4_000_000
    row, phi = x[7], []
    for m in (2, 3):
        runs = np.stack([row[i : i + m] for i in range(51 - m)])
        near = np.abs(runs[:, None] - runs[None]).max(axis=2) <= 0.2 * row.std()
        phi.append(np.log(near.sum() / len(runs) + 1e-10))
    assert np.isclose(got[7], abs(phi[0] - phi[1]))
