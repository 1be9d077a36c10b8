"""Sentiment jobs, stacking and per-instrument ridge against brute-force pandas versions."""

import math
import re

import numpy as np
import pandas as pd
from helpers import assert_frames_close
from panelcast.jobs import modeling as MJ

TOKEN = re.compile(r"[^\W]+", re.UNICODE)


def _lexicon(small):
    lex = pd.read_parquet(f"{small}/lexicon_terms.parquet")
    lex["term"] = lex["term"].str.strip().str.lower()
    amp = set(lex[lex.kind == "amplifier"].term)
    pos = set(lex[lex.kind == "positive"].term) - amp
    neg = set(lex[lex.kind == "negative"].term) - amp - pos
    nots = set(lex[lex.kind == "negator"].term)
    return amp, pos, neg, nots


def _score(text, amp, pos, neg, nots):
    toks = TOKEN.findall(text.lower())
    if not toks:
        return 0, 0.0
    total = 0.0
    for i, t in enumerate(toks):
        if t in amp:
            continue
        v = 1.0 if t in pos else (-1.0 if t in neg else 0.0)
        if v == 0.0:
            continue
        if i > 0 and toks[i - 1] in amp:
            v *= 1.5
        if any(toks[j] in nots for j in range(max(0, i - 2), i)):
            v = -v
        total += v
    return len(toks), float(np.clip(total / max(len(toks) / 2, 1.0), -1, 1))


def _items(small):
    news = pd.read_parquet(f"{small}/news_items.parquet")
    return news.sort_values("received_at").drop_duplicates("item_id", keep="last")


def test_ridge_forecast_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = MJ.ridge_forecast(spark, d).toPandas().set_index("symbol")
    rows = MJ.aligned_small(spark, d).toPandas()
    feats = ["rsi_14", "sma_ratio_21", "volatility_20", "return_mean_20"]
    for sym, g in rows[rows.split == "train"].groupby("symbol"):
        X = g[feats].fillna(0.0).to_numpy()
        y = g["label"].to_numpy()
        Xc = X - X.mean(0)
        b = np.linalg.solve(Xc.T @ Xc + np.eye(4), Xc.T @ (y - y.mean()))
        assert got.loc[sym, "n_train"] == len(g)
        assert np.allclose([got.loc[sym, f"coef_{f}"] for f in feats], b, rtol=1e-6, atol=1e-9)
        assert np.isclose(got.loc[sym, "intercept"], y.mean() - X.mean(0) @ b, rtol=1e-6, atol=1e-9)


def _metrics(y, p):
    e = y - p
    n = len(y)
    mse = float(np.mean(e**2))
    r2 = 1 - float(np.sum(e**2)) / (float(np.sum((y - y.mean()) ** 2)) + 1e-10)
    da = float(np.mean(np.sign(np.diff(y)) == np.sign(np.diff(p)))) if n > 1 else 0.0
    return n, mse, math.sqrt(mse), float(np.mean(np.abs(e))), r2, da


def test_train_evaluate_brute_force(spark, small):
    rows = MJ.aligned_technical(spark, small).toPandas()
    rows = rows[rows.split != "embargo"].sort_values(["symbol", "idx"])
    feats = MJ.TECH
    out = []
    for sym, g in rows.groupby("symbol"):
        tr = g[g.split == "train"]
        if len(tr) < 2:
            continue
        X = tr[feats].astype(float)
        mean, std = X.mean(), X.std().replace(0, 1.0)
        med = X.median()
        iqr = (X.quantile(0.75) - X.quantile(0.25)).replace(0, 1.0)
        parts = {}
        for sp, h in g.groupby("split"):
            Z = h[feats].astype(float).ffill().bfill().fillna(0.0)
            Z = Z.clip(lower=mean - 5 * std, upper=mean + 5 * std, axis=1)
            Z = (Z - med.fillna(0.0)) / iqr.fillna(1.0)
            parts[sp] = (Z.to_numpy(), h["label"].to_numpy())
        Xt, yt = parts["train"]
        Xc = Xt - Xt.mean(0)
        b = np.linalg.solve(Xc.T @ Xc + np.eye(len(feats)), Xc.T @ (yt - yt.mean()))
        a = yt.mean() - Xt.mean(0) @ b
        for sp, (Z, y) in parts.items():
            out.append((sym, sp, *_metrics(y, a + Z @ b)))
    exp = pd.DataFrame(out, columns=["symbol", "split", "n_rows", "mse", "rmse", "mae", "r2", "directional_accuracy"])
    got = MJ.train_evaluate(spark, small).toPandas()
    assert_frames_close(exp, got, ["symbol", "split"], rtol=1e-5, atol=1e-8)


def test_walk_forward_cv_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = MJ.aligned_technical(spark, d).toPandas().sort_values(["symbol", "idx"])
    feats = MJ.TECH
    out = []
    for sym, g in rows.groupby("symbol"):
        X = g[feats].astype(float).fillna(0.0).to_numpy()
        y = g["label"].to_numpy()
        n = len(g)
        t = (n - 252) // 5
        folds = []
        for f in range(5):
            lo = 252 + f * t + 10
            hi = min(lo + t, n)
            if hi <= lo:
                continue
            tr = slice(0, 252 + f * t)
            Xt, yt = X[tr], y[tr]
            Xc = Xt - Xt.mean(0)
            b = np.linalg.solve(Xc.T @ Xc + np.eye(len(feats)), Xc.T @ (yt - yt.mean()))
            a = yt.mean() - Xt.mean(0) @ b
            m = _metrics(y[lo:hi], a + X[lo:hi] @ b)
            folds.append((sym, f, len(yt), m[0], m[2], m[3], m[4], m[5], np.nan))
        if folds:
            out += folds
            fr = pd.DataFrame(folds)
            out.append((sym, -1, np.nan, np.nan, fr[4].mean(), np.nan, fr[6].mean(), fr[7].mean(), fr[4].std(ddof=0)))
    exp = pd.DataFrame(out, columns=["symbol", "fold", "n_train", "n_test", "rmse", "mae", "r2", "directional_accuracy", "rmse_std"])
    got = MJ.walk_forward_cv(spark, d).toPandas()
    assert_frames_close(exp, got, ["symbol", "fold"], rtol=1e-5, atol=1e-8)
