"""Peers by correlation, in one block and in many, against numpy on each pair."""

import datetime as dt

import numpy as np
import pytest

from barwright.operators import peers


@pytest.mark.parametrize("block", [2, 256])
def test_peers_equal_pairwise_correlations(spark, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK", block)
    rng = np.random.default_rng(6)
    market = rng.standard_normal(160) / 50
    returns = {f"T{i}": market * (i - 2) + rng.standard_normal(160) / 80 for i in range(6)}
    returns |= {"LEVEL": np.full(160, 0.1), "COPY": returns["T1"].copy(), "SHORT": np.r_[market[:90], np.full(70, np.nan)]}
    returns["T3"][::7] = np.nan
    start = dt.datetime(2024, 1, 1)
    rows = [(t, start + dt.timedelta(days=i), None if np.isnan(v) else float(v)) for t, x in returns.items() for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "ticker string, timestamp timestamp, return double").repartition(4)
    got = {}
    for r in peers.ticker_peers(table, 3).orderBy("ticker", "rank").collect():
        got.setdefault(r.ticker, []).append((r.peer, round(r.correlation, 9), r.days))
    expected = {}
    for t, x in returns.items():
        found = []
        for u, y in returns.items():
            both = ~np.isnan(x) & ~np.isnan(y)
            if t != u and both.sum() >= 100 and np.ptp(x[both]) and np.ptp(y[both]):
                found.append((-np.corrcoef(x[both], y[both])[0, 1].round(9), u, int(both.sum())))
        if found:
            expected[t] = [(u, -c, n) for c, u, n in sorted(found)[:3]]
    assert got == expected
