"""Cleaning, fills, splits, sentiment, quantiles, ridge and streaming restarts."""

import math
import os
import re
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelcast.functions.quantiles import exact_quantiles
from panelcast.operators import backtest as BT
from panelcast.operators import models as M
from panelcast.operators import prepare as P
from panelcast.operators import splits as SP
from panelcast.sources import bars as B


def test_positions_are_dense_and_unique(spark, small, block_rows):
    block_rows(50)
    raw = B.read_price_bars(spark, f"{small}/price_bars.parquet")
    idx = B.indexed_bars(raw).toPandas().sort_values(["symbol", "ts"])
    for _, g in idx.groupby("symbol"):
        assert g["idx"].tolist() == list(range(len(g)))


def _series(spark, values):
    rows = [("m", "T", (pd.Timestamp("2023-01-01") + pd.Timedelta(hours=i)).to_pydatetime(), v, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "model_name string, symbol string, ts timestamp_ntz, x double, idx long")


def test_worked_fills(spark):
    s = _series(spark, [None, 1.0, None, 3.0, None])
    ff = P.fill_series(s, ["model_name", "symbol"], "x", "ffill").orderBy("idx").toPandas()["value"].tolist()
    assert ff == [1.0, 1.0, 1.0, 3.0, 3.0]
    li = P.fill_series(s, ["model_name", "symbol"], "x", "interpolate").orderBy("idx").toPandas()["value"].tolist()
    assert li == [1.0, 1.0, 2.0, 3.0, 3.0]
    none = P.fill_series(_series(spark, [None, None]), ["model_name", "symbol"], "x", "ffill").toPandas()["value"].tolist()
    assert none == [0.0, 0.0]


def test_fills_across_blocks(spark, block_rows):
    block_rows(3)
    vals = [None, None, None, None, 5.0, None, None, None, None, None, 8.0, None, None]
    s = _series(spark, vals)
    li = P.fill_series(s, ["model_name", "symbol"], "x", "interpolate").orderBy("idx").toPandas()["value"].tolist()
    exp = pd.Series(vals, dtype=float).interpolate().ffill().bfill().tolist()
    assert np.allclose(li, exp)


def test_worked_splits(spark):
    rows = spark.createDataFrame([("A", i) for i in range(100)], "symbol string, idx long")
    sp = SP.temporal_split(rows).toPandas().sort_values("idx")
    got = {k: (g["idx"].min(), g["idx"].max() + 1) for k, g in sp.groupby("split")}
    assert got["train"] == (0, 70) and got["validation"] == (80, 85) and got["test"] == (95, 100)
    sizes = spark.createDataFrame([("A", 100)], "symbol string, n long")
    wf = SP.walk_forward_bounds(sizes, ["symbol"], folds=3, min_train=40, embargo=5).filter("role = 'test'").orderBy("fold").toPandas()
    assert list(zip(wf.lo, wf.hi)) == [(45, 65), (65, 85), (85, 100)]
    pg = SP.purged_bounds(spark.createDataFrame([("A", 103)], "symbol string, n long"), ["symbol"], embargo_pct=0.02).filter("fold = 1").orderBy("role", "part").toPandas()
    assert list(zip(pg.role, pg.lo, pg.hi)) == [("test", 20, 40), ("train", 0, 18), ("train", 42, 103)]


def test_exact_quantiles_with_ties(spark):
    rng = np.random.default_rng(1)
    groups = {
        "mixed": np.concatenate([rng.normal(size=5000), np.full(300, 0.25), rng.integers(0, 5, 700).astype(float)]),
        "mostly zero": np.concatenate([np.zeros(4000), rng.normal(size=50)]),
        "far apart": np.concatenate([rng.normal(size=500), [1e9, -1e300, 1e308, -1e308]]),
        "small": np.array([1.0, 3.0]),
        "single": np.array([-0.5]),
        None: rng.normal(size=300),
    }
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("small", None), ("nothing", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = {"q05": 0.05, "q24": 0.2401, "q25": 0.25, "q50": 0.5, "q95": 0.95, "q100": 1.0}
    for bins in (4, 4096):
        found = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", list(probs.values()), bins=bins).collect()}
        assert found.keys() == groups.keys()
        for k, values in groups.items():
            assert found[k]["n"] == len(values)
            for name, p in probs.items():
                assert np.isclose(found[k][name], np.quantile(values, p), rtol=1e-12, atol=1e-12), (k, name)


def test_preprocessing_is_the_same_for_groups_of_any_size(spark):
    draw = np.random.default_rng(4)
    rows = [(k, float(draw.normal()), None if i % 3 else float(i % 5), 0.0) for k in "ab" for i in range(101)]
    train = spark.createDataFrame(rows, "k string, x double, y double, z double")
    ways = [M.fit_preprocess(train, ["k"], ["x", "y", "z"], wide_rows=n).orderBy("k", "feature").toPandas() for n in (1000, 10)]
    pd.testing.assert_frame_equal(*ways)
    assert np.isclose(ways[0]["center"][0], np.median([x for k, x, _, _ in rows if k == "a"])) and ways[0]["spread"][2] == 1


def test_ridge_fits_each_group_by_its_own_rows(spark):
    draw = np.random.default_rng(7)
    frames = []
    for group, slope in (("up", 2.0), ("down", -1.5)):
        x = draw.uniform(-1, 1, (150, 3))
        frames.append(pd.DataFrame(x, columns=["a", "b", "c"]).assign(g=group, label=slope * x[:, 1] + 4 + draw.normal(0, 0.01, 150)))
    rows = pd.concat(frames)
    fits = M.fit_ridge(spark.createDataFrame(rows), ["g"], ["a", "b", "c"], alpha=0.5).toPandas().set_index("g")
    for group, own in rows.groupby("g"):
        # The penalty as three more rows of data, the intercept as a column of its own.
        x = np.vstack([np.column_stack([np.ones(150), own[["a", "b", "c"]]]), np.eye(4)[1:] * math.sqrt(0.5)])
        expected = np.linalg.lstsq(x, np.append(own["label"], np.zeros(3)), rcond=None)[0]
        assert np.allclose([fits["intercept"][group], *fits["coefs"][group]], expected, atol=1e-9)
        assert fits["n_train"][group] == 150


def test_a_series_that_starts_with_a_total_loss(spark):
    rows = spark.createDataFrame([("a", i, r) for i, r in enumerate([-1.0, 0.5, 0.1])], "k string, idx long, net double")
    assert [r["drawdown"] for r in BT.drawdowns(rows, ["k"]).orderBy("idx").collect()] == [0.0, 0.0, 0.0]


def test_values_and_symbols_lose_all_white_space(spark):
    from panelcast.functions.numeric import parse_decimal
    from panelcast.sources.bars import normalize_symbol

    row = spark.createDataFrame([("\t 1.5\r\n", "\tab.x \n")], "v string, s string").select(parse_decimal("v").alias("v"), normalize_symbol(F.col("s")).alias("s"))
    assert tuple(row.first()) == (1.5, "AB.X")


def test_bootstrap_interval_on_normal_returns(spark):
    from panelcast.operators import profile as PR

    # Made-up normal returns for three instruments.
    rng = np.random.default_rng(7)
    rows, data = [], {}
    for s, n in (("A", 600), ("B", 3000)):
        x = rng.normal(0.001, 0.02, n)
        data[s] = x
        ts = pd.date_range("2023-01-01", periods=n, freq="h")
        rows += [(s, ts[i].to_pydatetime(), float(x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, r double")
    got = PR.bootstrap_mean_ci(df, bucket_rows=500).toPandas().set_index("symbol")
    again = PR.bootstrap_mean_ci(df, bucket_rows=500).toPandas().set_index("symbol")
    for s, x in data.items():
        n, sd, m = len(x), x.std(ddof=1), x.mean()
        half = sd / np.sqrt(n)
        row = got.loc[s]
        assert row["n"] == n and abs(row["mean"] - m) < 1e-12
        assert abs(row["lower"] - (m - 1.96 * half)) <= 0.2 * half
        assert abs(row["upper"] - (m + 1.96 * half)) <= 0.2 * half
        assert row["lower"] == again.loc[s, "lower"] and row["upper"] == again.loc[s, "upper"]


def test_quantiles_of_groups_keyed_by_column(spark):
    df = spark.createDataFrame([(c, float(v)) for c in ("open", "close") for v in range(5)], "column string, v double")
    assert {tuple(r) for r in exact_quantiles(df, ["column"], "v", [0.25]).collect()} == {("open", 5, 1.0), ("close", 5, 1.0)}
