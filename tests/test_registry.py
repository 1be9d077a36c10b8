import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.jobs import modeling
from panelcast.operators import registry as R
from panelcast.sources.bars import load_indexed_bars

FITS = "model_name string, version string, features array<string>, intercept double, coefs array<double>, params map<string,string>, metrics map<string,double>"


def test_stored_models_score_by_feature_name(spark, tmp_path):
    folder = str(tmp_path / "models")
    fits = spark.createDataFrame([("m", "1", ["a", "b"], 1.0, [10.0, 100.0], {}, {}), ("m", "2", ["b"], 0.0, [1.0], {}, {})], FITS)
    first = R.register_models(spark, folder, fits)
    again = R.register_models(spark, folder, fits.withColumn("intercept", F.lit(5.0)))
    assert sorted(map(tuple, first.select("model_id", "intercept").collect())) == sorted(map(tuple, again.select("model_id", "intercept").collect()))
    rows = spark.createDataFrame([("1", 2.0, 3.0), ("2", None, 3.0), ("2", 1.0, None), ("3", 1.0, 1.0)], "version string, a double, b double")
    rows = rows.withColumn("model_id", R.model_id(F.lit("m"), "version"))
    assert sorted(r["prediction"] for r in R.score(rows, R.read_models(spark, folder), ["b", "a"]).collect()) == [0, 3, 321]


@pytest.mark.parametrize("coefs", [None, [1.0], [1.0, None], [1.0, float("nan")]])
def test_models_that_are_not_fitted_are_refused(spark, tmp_path, coefs):
    with pytest.raises(ValueError, match="m 1 is not fitted"):
        R.register_models(spark, str(tmp_path), spark.createDataFrame([("m", "1", ["a", "b"], 1.0, coefs, {}, {})], FITS))
    assert R.read_models(spark, str(tmp_path)).count() == 0


def test_monthly_models_know_only_the_past(spark, small, tmp_path):
    folder = str(tmp_path / "models")
    got = modeling.retrain_and_score(spark, small, folder).toPandas()
    assert modeling.retrain_and_score(spark, small, folder).count() == len(got)
    models = R.read_models(spark, folder)
    assert models.count() == models.select("model_name", "version").distinct().count() == len(got[["symbol", "version"]].drop_duplicates())
    features = list(modeling.P.ALIGN_FEATURES)
    rows = modeling.P.model_features(load_indexed_bars(spark, small)).toPandas()
    bars = load_indexed_bars(spark, small).select("symbol", "ts", "label").toPandas()
    rows = rows.merge(bars, on=["symbol", "ts"]).sort_values(["symbol", "ts"]).fillna({f: 0.0 for f in features})
    rows["next_ts"] = rows.groupby("symbol")["ts"].shift(-1)
    expected = []
    for symbol, own in rows.groupby("symbol"):
        for month, scored in own.groupby(own["ts"].dt.to_period("M")):
            train = own[(own["next_ts"] < month.start_time) & own["label"].notna()]
            if len(train) < 2:
                continue
            x, y = train[features].to_numpy(), train["label"].to_numpy()
            centred = x - x.mean(0)
            coefs = np.linalg.solve(centred.T @ centred + np.eye(4), centred.T @ (y - y.mean()))
            value = y.mean() + (scored[features].to_numpy() - x.mean(0)) @ coefs
            expected.append(pd.DataFrame({"symbol": symbol, "ts": scored["ts"], "version": str(month), "n_train": len(train), "prediction": value}))
    expected = pd.concat(expected).sort_values(["symbol", "ts"], ignore_index=True)
    got = got.sort_values(["symbol", "ts"], ignore_index=True)
    pd.testing.assert_frame_equal(got, expected, check_dtype=False, rtol=1e-6, atol=1e-9)
