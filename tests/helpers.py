import numpy as np
import pandas as pd


def assert_frames_close(expected: pd.DataFrame, got: pd.DataFrame, keys, rtol=1e-7, atol=1e-9):
    """Same rows by key and every non-key column equal within tolerance (NULL matches NULL/NaN)."""
    e = expected.sort_values(list(keys)).reset_index(drop=True)
    g = got.sort_values(list(keys)).reset_index(drop=True)
    assert len(e) == len(g), (len(e), len(g))
    for k in keys:
        assert (e[k].astype(str).values == g[k].astype(str).values).all(), k
    bad = []
    for c in e.columns:
        if c in keys:
            continue
        a = pd.to_numeric(e[c], errors="coerce").to_numpy(dtype=float)
        b = pd.to_numeric(g[c], errors="coerce").to_numpy(dtype=float)
        ok = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
        if not ok.all():
            i = int(np.where(~ok)[0][0])
            bad.append((c, int((~ok).sum()), a[i], b[i]))
    assert not bad, bad


def bars_frame(spark, closes, opens=None, highs=None, lows=None, volumes=None, symbol="T"):
    """A small clean-bar frame with positions, hourly from 2023-01-01 (made up for the test)."""
    n = len(closes)
    opens = opens or list(closes)
    highs = highs or [c + 1.0 for c in closes]
    lows = lows or [c - 1.0 for c in closes]
    volumes = volumes or [1.0] * n
    ts = pd.date_range("2023-01-01", periods=n, freq="h")
    rows = [(symbol, ts[i].to_pydatetime(), float(opens[i]), float(highs[i]), float(lows[i]), float(closes[i]), float(volumes[i]), i) for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double, idx long")
