"""Forecast metrics, ensembles, backtests and risk reports against pandas brute force."""

import numpy as np
import pandas as pd
from helpers import bars_frame
from pyspark.sql import functions as F
from panelcast.operators import backtest as BT


def test_worked_net_returns_and_drawdown(spark):
    from panelcast.operators import backtest as BT

    # Positions 1, 1, -1 on closes giving returns 0, 0.01, 0.02 (made-up series).
    closes = [100.0, 101.0, 103.02]
    rows = [("m", "T", (pd.Timestamp("2023-01-01") + pd.Timedelta(hours=i)).to_pydatetime(), p) for i, p in enumerate([1.0, 1.0, -1.0])]
    pos = spark.createDataFrame(rows, "model_name string, symbol string, ts timestamp_ntz, position double")
    bars = spark.createDataFrame([("T", (pd.Timestamp("2023-01-01") + pd.Timedelta(hours=i)).to_pydatetime(), c) for i, c in enumerate(closes)], "symbol string, ts timestamp_ntz, close double")
    led = BT.ledger(pos, bars).orderBy("ts").toPandas()
    assert np.allclose(led["net"], [0.0, 0.01, 0.017])
    rets = spark.createDataFrame([("m", "T", (pd.Timestamp("2023-01-01") + pd.Timedelta(hours=i)).to_pydatetime(), x) for i, x in enumerate([-0.1, 0.1, -0.5, 0.2])], "model_name string, symbol string, ts timestamp_ntz, net double")
    dd = BT.drawdowns(rets, ["model_name", "symbol"]).orderBy("ts").toPandas()
    assert np.allclose(dd["drawdown"], [0.0, 0.0, -0.5, -0.4])
    assert dd["dd_run"].max() == 2


def test_ledger_reads_positions_once(spark):
    bars = bars_frame(spark, [100.0 + i for i in range(40)])
    read = spark.sparkContext.accumulator(0)

    def seen(x):
        read.add(1)
        return x

    pos = bars.select(F.lit("m").alias("model_name"), "symbol", "ts", F.udf(seen, "double")(F.col("volume") / 2).alias("position"))
    assert BT.ledger(pos, bars).count() == 40
    assert read.value == 40
