"""Jobs without an exact SQL statement, checked against brute force on the sf0.01 tables."""

import math

from barwright.plans import bars, evaluation, reports


def within_rank_bound(values, got, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_return_quantiles_per_ticker(spark, sf001):
    ind = bars.bar_indicator_table(spark, sf001).toPandas()
    ind = ind[ind["return"].notna()]
    got = reports.return_quantile_table(spark, sf001).toPandas().set_index("ticker")
    assert set(got.index) == set(ind.ticker)
    for ticker, g in ind.groupby("ticker"):
        row = got.loc[ticker]
        assert row.n == len(g)
        for q, col in ((0.05, "q05"), (0.5, "q50"), (0.95, "q95")):
            assert within_rank_bound(g["return"].tolist(), row[col], q)
        assert row.q05 <= row.q50 <= row.q95


def test_daily_median_return(spark, sf001):
    ind = bars.bar_indicator_table(spark, sf001).toPandas()
    ind = ind[ind["return"].notna()]
    ind["date"] = ind.timestamp.dt.date
    got = reports.daily_median_return_table(spark, sf001).toPandas().set_index("date")
    assert len(got) == ind.date.nunique()
    for day, g in ind.groupby("date"):
        assert got.loc[day].tickers == len(g)
        assert within_rank_bound(g["return"].tolist(), got.loc[day].median_return, 0.5)


def test_split_jobs_hold_their_counts(spark, sf001):
    strat = evaluation.stratified_split_table(spark, sf001).toPandas()
    n = len(strat)
    assert (strat.side == "test").sum() == math.ceil(round(0.3 * n, 9))
    for _, g in strat.groupby("target"):
        assert abs((g.side == "test").sum() - 0.3 * len(g)) < 1
    rand = evaluation.random_split_table(spark, sf001).toPandas()
    assert (rand.side == "test").sum() == math.ceil(round(0.2 * len(rand), 9))
    again = evaluation.random_split_table(spark, sf001).toPandas()
    assert rand.sort_values(["ticker", "timestamp"]).side.tolist() == again.sort_values(["ticker", "timestamp"]).side.tolist()
