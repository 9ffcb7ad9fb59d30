"""The indicator block against a direct pandas statement of its rules, on random series with gaps."""

import datetime as dt

import numpy as np
import pandas as pd

from barwright.operators import features as FT

BARS = "ticker string, timestamp timestamp, open double, close double, volume double"


def random_bars(seed=1, tickers=40):
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(tickers):
        n = int(rng.integers(1, 70))
        close = 50 * np.cumprod(1 + rng.normal(0, 0.02, n))
        volume = rng.integers(0, 5, n).astype(float) * 1000  # zeros included
        for i in range(n):
            c = None if rng.random() < 0.08 else float(round(close[i], 2))
            v = None if rng.random() < 0.05 else float(volume[i])
            rows.append((f"T{k:02d}", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 1.0, c, v))
    return rows


def safe_change(cur: pd.Series, base: pd.Series) -> pd.Series:
    out = cur / base.where(base != 0) - 1
    return out.where(base.notna() & (base != 0))


def full(series: pd.Series, n: int, fn: str) -> pd.Series:
    return getattr(series.rolling(n, min_periods=n), fn)()


def pandas_statement(g: pd.DataFrame) -> pd.DataFrame:
    g = g.sort_values("timestamp").reset_index(drop=True)
    c, v = g.close.ffill(), g.volume.ffill()
    out = g.copy()
    out["return"] = safe_change(c, c.shift(1))
    out["return_lag1"] = out["return"].shift(1)
    out["volatility_5d"] = full(out["return"], 5, "std")
    out["volatility_20d"] = full(out["return"], 20, "std")
    out["momentum_5d"] = safe_change(c, c.shift(5))
    out["ma5"] = full(g.close, 5, "mean")
    out["ma20"] = full(g.close, 20, "mean")
    out["ma5_ma20_diff"] = out.ma5 - out.ma20
    vma = full(g.volume, 20, "mean")
    out["volume_ratio_20"] = (g.volume / vma.where(vma != 0)).where(vma != 0)
    out["volume_change_1d"] = safe_change(v, v.shift(1))
    out["price_above_ma20"] = (g.close > out.ma20).astype(int)
    out["weekday"] = g.timestamp.dt.weekday
    out["day_of_month"] = g.timestamp.dt.day
    out["volume_ma20"] = vma
    nxt = out["return"].shift(-1)
    out["target"] = (nxt > 0).astype(float)
    out.loc[out.index[-1], "target"] = np.nan
    return out


def test_indicators_equal_pandas_statement(spark):
    rows = random_bars()
    got = FT.indicators(spark.createDataFrame(rows, BARS)).toPandas()
    frame = pd.DataFrame(rows, columns=["ticker", "timestamp", "open", "close", "volume"])
    want = pd.concat([pandas_statement(g) for _, g in frame.groupby("ticker")], ignore_index=True)
    got = got.sort_values(["ticker", "timestamp"]).reset_index(drop=True)
    want = want.sort_values(["ticker", "timestamp"]).reset_index(drop=True)
    assert len(got) == len(want)
    for col in FT.INDICATOR_COLUMNS[2:]:
        a, b = got[col].astype(float).to_numpy(), want[col].astype(float).to_numpy()
        same = (np.isnan(a) & np.isnan(b)) | np.isclose(a, b, rtol=1e-9, atol=1e-12)
        assert same.all(), f"{col}: {int((~same).sum())} rows differ"


def test_a_later_bar_never_changes_earlier_features(spark):
    rows = random_bars(seed=2, tickers=10)
    last = {}
    for r in rows:
        last[r[0]] = max(last.get(r[0], r[1]), r[1])
    changed = [(t, ts, o, (c or 1.0) * 3, (v or 0.0) + 7.0) if ts == last[t] else (t, ts, o, c, v)
               for t, ts, o, c, v in rows]
    cols = [c for c in FT.INDICATOR_COLUMNS if c != "target"]
    before = FT.indicators(spark.createDataFrame(rows, BARS)).select(*cols).toPandas()
    after = FT.indicators(spark.createDataFrame(changed, BARS)).select(*cols).toPandas()
    key = ["ticker", "timestamp"]
    merged = before.merge(after, on=key, suffixes=("_b", "_a"))
    earlier = merged[merged.apply(lambda r: r.timestamp < last[r.ticker], axis=1)]
    for col in cols[2:]:
        a, b = earlier[f"{col}_b"].astype(float).to_numpy(), earlier[f"{col}_a"].astype(float).to_numpy()
        assert ((np.isnan(a) & np.isnan(b)) | (a == b)).all(), col
