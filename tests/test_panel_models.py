"""Jobs over all instruments at once, and the choices of preprocessing and parameter search, against pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from helpers import assert_frames_close

from panelcast.jobs import modeling
from panelcast.operators import models as M
from panelcast.operators import prepare as P

FEATURES = list(P.ALIGN_FEATURES)


def _ridge(rows, features, alpha=1.0):
    """Intercept and coefficients; the penalty as further rows of data."""
    x, y = rows[features].fillna(0.0).to_numpy(float), rows["label"].to_numpy(float)
    a = np.vstack([np.column_stack([np.ones(len(x)), x]), np.eye(len(features) + 1)[1:] * math.sqrt(alpha)])
    return np.linalg.lstsq(a, np.concatenate([y, np.zeros(len(features))]), rcond=None)[0]


def _forecast(rows, features, beta):
    return beta[0] + rows[features].fillna(0.0).to_numpy(float) @ beta[1:]


def test_pooled_forecast(spark, data_root):
    path = f"{data_root}/sf0.01"
    rows = modeling.aligned_small(spark, path).drop("split").toPandas().sort_values(["symbol", "ts"])
    bars = modeling.load_indexed_bars(spark, path).select("symbol", "ts").toPandas().sort_values(["symbol", "ts"])
    bars["next"] = bars.groupby("symbol")["ts"].shift(-1).dt.normalize()
    rows = rows.merge(bars, on=["symbol", "ts"])
    day = rows["ts"].dt.normalize()
    days = np.sort(day.unique())
    a, b = int(len(days) * 0.7), int(len(days) * (0.7 + 0.15))
    parts = {"train": (0, a), "validation": (a + 10, b), "test": (b + 10, len(days))}
    split = {d: name for name, (lo, hi) in parts.items() for d in days[lo:hi]}
    rows["split"], rows["then"] = day.map(split), rows["next"].map(split)
    rows = rows[rows["split"].notna() & (rows["then"].isna() | (rows["then"] == rows["split"]))]
    train = rows[rows["split"] == "train"]
    rows["e"] = rows["label"] - _forecast(rows, FEATURES, _ridge(train, FEATURES))
    expected = rows.groupby(["symbol", "split"])["e"].agg(n_rows="count", mse=lambda e: np.mean(e**2), mae=lambda e: np.mean(np.abs(e))).reset_index()
    expected["n_train"] = expected["symbol"].map(train["symbol"].value_counts()).fillna(0)
    got = modeling.pooled_forecast(spark, path).toPandas()
    assert_frames_close(expected, got[expected.columns], ["symbol", "split"], rtol=1e-6)


@pytest.mark.parametrize("fill", ["ffill", "interpolate"])
@pytest.mark.parametrize("scaling", ["robust", "standard", "minmax", "none"])
def test_preprocessing_choices(spark, block_rows, fill, scaling):
    block_rows(7)
    draw = np.random.default_rng(3)
    rows = pd.DataFrame({"k": np.repeat(["a", "b"], 40), "idx": np.tile(np.arange(40), 2), "split": np.tile(np.repeat(["train", "test"], [28, 12]), 2)})
    rows["x"], rows["flat"], rows["none"] = np.where(draw.random(80) < 0.6, np.nan, draw.normal(3, 2, 80)), 4.0, np.nan
    names = ["x", "flat", "none"]
    table = spark.createDataFrame([tuple(None if v != v else v for v in r) for r in rows.itertuples(index=False)], "k string, idx bigint, split string, x double, flat double, none double")
    stats = M.fit_preprocess(table.where("split = 'train'"), ["k"], names, scaling=scaling)
    got = M.apply_preprocess(table, stats, ["k"], names, fill=fill).toPandas().sort_values(["k", "idx"], ignore_index=True)
    for name in names:
        filled = rows.groupby(["k", "split"])[name].transform(lambda v: (v.ffill() if fill == "ffill" else v.interpolate()).ffill().bfill()).fillna(0.0)
        for k, own in rows[rows["split"] == "train"].groupby("k"):
            x, v = filled[rows["k"] == k], own[name].dropna().to_numpy()
            if len(v):
                x = x.clip(v.mean() - 5 * (v.std(ddof=1) or 1), v.mean() + 5 * (v.std(ddof=1) or 1))
                low, middle, high = np.quantile(v, [0.25, 0.5, 0.75])
                centre, spread = {"robust": (middle, high - low), "standard": (v.mean(), v.std()), "minmax": (v.min(), np.ptp(v)), "none": (0, 1)}[scaling]
                x = (x - centre) / (spread or 1)
            assert np.allclose(got.loc[rows["k"] == k, name], x), (name, k)


def test_unknown_choices_are_refused(spark):
    table = spark.createDataFrame([("a", 0, 1.0)], "k string, idx bigint, x double")
    with pytest.raises(ValueError):
        M.fit_preprocess(table, ["k"], ["x"], scaling="other")
    with pytest.raises(ValueError):
        P.fill_columns(table, ["k"], ["x"], "other")


def test_search_over_several_parameters(spark):
    draw = np.random.default_rng(6)
    rows = pd.DataFrame(draw.normal(size=(185, 3)), columns=["a", "b", "c"]).assign(k="s", idx=np.arange(185))
    rows["label"] = np.where(rows["idx"] < 90, -1, 1) * rows["b"] + draw.normal(0, 0.1, 185)  # only later rows are of use at the end
    sets = {"first": ["a", "b"], "last": ["c"]}
    got = M.search_ridge(spark.createDataFrame(rows), ["k"], sets, trials=12).toPandas()
    assert len(got) == 12 and set(got["features"]) == set(sets) and got["memory"].between(1, 5).all() and got["folds"].eq(5).all()
    size = 185 // 6
    for r in got.itertuples():
        errors = []
        for piece in range(1, 6):
            train = rows[max(0, piece - r.memory) * size : piece * size]
            test = rows[piece * size : (piece + 1) * size]
            errors.append(np.sqrt(np.mean((test["label"] - _forecast(test, sets[r.features], _ridge(train, sets[r.features], r.alpha))) ** 2)))
        assert np.isclose(r.mean_rmse, np.mean(errors), rtol=1e-6)
    best = got[got["best"]]
    assert len(best) == 1 and best["mean_rmse"].item() == got["mean_rmse"].min() and best["features"].item() == "first"


def test_search_needs_no_rows_for_known_sizes(spark):
    rows = spark.createDataFrame([("s", i, float(i % 7), float(i % 5)) for i in range(60)], "k string, idx bigint, x double, label double")
    known = spark.createDataFrame([("s", 60)], "k string, n bigint")
    found = [M.search_ridge(rows, ["k"], {"all": ["x"]}, trials=3, sizes=n).orderBy("trial").collect() for n in (None, known)]
    assert found[0] == found[1] and len(found[0]) == 3


def test_models_are_solved_group_by_group(spark):
    rows = spark.createDataFrame([(s, float(i), 2.0 * i + k) for k, s in enumerate("AB") for i in range(5)], "symbol string, x double, label double")
    fits = M.fit_ridge(rows, ["symbol"], ["x"], alpha=0.0)
    assert "FlatMapGroupsInPandas" in fits._jdf.queryExecution().optimizedPlan().toString()
    assert {r["symbol"]: round(r["intercept"], 6) for r in fits.collect()} == {"A": 0.0, "B": 1.0}


def test_wide_rows_are_neither_stored_nor_moved(spark, small):
    rows = modeling.aligned_technical(spark, small)
    fits = spark.createDataFrame([("ABC", 0.0, [0.0] * 89)], "symbol string, intercept double, coefs array<double>")
    plan = M.predict(rows, fits, ["symbol"], modeling.TECH)._jdf.queryExecution().executedPlan().toString()
    after, features, _ = plan.partition("MapInArrow")  # what uses the features stands above them
    assert features and "BroadcastHashJoin" in after and "hashpartitioning" not in after
