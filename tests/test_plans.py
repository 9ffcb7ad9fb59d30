"""Physical-plan shape: pre-aggregation, shuffle counts, pushdown and pruning."""

import datetime as dt
import re

from barwright.operators import bars as B
from barwright.operators import features as FT
from barwright.sources.tables import read_bar_store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|SinglePartition|rangepartitioning\([^)]*\))", plan)


def test_canonical_bars_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = plan_of(B.canonical_bars(read_bar_store(spark, sf001)))
    assert len(exchanges(plan)) == 1
    below_exchange = plan.split("Exchange", 1)[1]
    assert "partial_max" in below_exchange


def test_feature_windows_add_one_shuffle_on_ticker(spark, sf001):
    plan = plan_of(FT.next_day_features(B.canonical_bars(read_bar_store(spark, sf001))))
    ex = exchanges(plan)
    assert len(ex) == 2 and ex[0].startswith("hashpartitioning(ticker")
    assert plan.count("Window [") >= 1 and "Sort [ticker" in plan
