"""Metrics and splits against brute-force computations on small generated rows."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from barwright.operators import metrics as M
from barwright.operators.splits import assign_split

EXAMPLE = [(0.9, 1), (0.7, 1), (0.4, 1), (0.7, 0), (0.6, 0), (0.3, 0), (0.2, 0), (0.1, 0)]


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_report_and_confusion_example(spark):
    df = spark.createDataFrame([(y, int(s > 0.5)) for s, y in EXAMPLE], "actual int, predicted int")
    cells = {(r.actual, r.predicted): r["count"] for r in M.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 3, (0, 1): 2, (1, 0): 1, (1, 1): 2}
    rep = {r.label: r for r in M.classification_report(df).collect()}
    assert rep["1"].precision == pytest.approx(0.5) and rep["1"].recall == pytest.approx(2 / 3)
    assert rep["1"].f1 == pytest.approx(4 / 7) and rep["accuracy"].f1 == pytest.approx(5 / 8)
    assert rep["accuracy"].precision is None and rep["weighted avg"].support == 8


def test_empty_cells_and_zero_division(spark):
    df = spark.createDataFrame([(1, 1), (1, 1)], "actual int, predicted int")
    cells = {(r.actual, r.predicted): r["count"] for r in M.confusion_matrix(df).collect()}
    assert cells[(0, 0)] == 0 and sum(cells.values()) == 2
    rep = {r.label: r for r in M.classification_report(df).collect()}
    assert rep["0"].precision == 0.0 and rep["0"].f1 == 0.0 and rep["0"].support == 0


def test_auc_exact_and_binned(spark):
    df = spark.createDataFrame(EXAMPLE, "score double, label int")
    assert M.roc_auc_exact(df).first().auc == pytest.approx(5 / 6)
    rng = random.Random(3)
    rows = [(round(rng.gauss(y * 0.3, 1), 2), y) for y in (rng.randint(0, 1) for _ in range(3000))]
    big = spark.createDataFrame(rows, "score double, label int").repartition(5)
    exact = M.roc_auc_exact(big).first()
    assert exact.auc == pytest.approx(brute_auc(rows), abs=1e-12)
    assert (exact.positives, exact.negatives) == (sum(y for _, y in rows), sum(1 - y for _, y in rows))
    binned = M.roc_auc_binned(big).first().auc
    assert abs(binned - exact.auc) < 0.01 and 0 <= binned <= 1
    one_class = spark.createDataFrame([(0.1, 1), (0.2, 1)], "score double, label int")
    assert M.roc_auc_exact(one_class).first().auc is None


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "target int")
    got = {r.target: r.weight for r in M.class_weights(df).collect()}
    assert got[0] == pytest.approx(2 / 3) and got[1] == pytest.approx(2.0)


@pytest.mark.parametrize("share,n_pos,n_neg", [(0.3, 10, 0), (0.3, 7, 13), (0.2, 101, 57), (0.3, 1, 1)])
def test_stratified_split_counts_and_stability(spark, share, n_pos, n_neg):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    data = [("T%d" % (i % 3), base + dt.timedelta(days=i), 1 if i < n_pos else 0) for i in range(n_pos + n_neg)]
    df = spark.createDataFrame(data, "ticker string, timestamp timestamp, target int")
    a = {(r.ticker, r.timestamp): r.side for r in assign_split(df, share, 42, label="target").collect()}
    b = {(r.ticker, r.timestamp): r.side
         for r in assign_split(df.repartition(7).orderBy(F.rand(1)), share, 42, label="target").collect()}
    assert a == b
    n = n_pos + n_neg
    tests = [k for k, v in a.items() if v == "test"]
    assert len(tests) == math.ceil(round(share * n, 9))
    for cls, count in ((1, n_pos), (0, n_neg)):
        got = sum(1 for k in tests if [r for r in data if (r[0], r[1]) == k][0][2] == cls)
        assert abs(got - share * count) < 1


def test_split_per_group(spark):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    data = [(t, base + dt.timedelta(days=i), i % 2) for t in ("A", "B") for i in range(10 if t == "A" else 7)]
    df = spark.createDataFrame(data, "ticker string, timestamp timestamp, target int")
    out = assign_split(df, 0.3, 42, label="target", group=["ticker"]).where("side = 'test'")
    got = {r.ticker: r["count"] for r in out.groupBy("ticker").count().collect()}
    assert got == {"A": 3, "B": 3}


def test_accuracy_and_auc_of_probabilities(spark):
    rng = random.Random(9)
    rows = [(min(1.0, max(0.0, round(rng.random() * 0.6 + 0.3 * y, 3))), y) for y in (rng.randint(0, 1) for _ in range(500))]
    df = spark.createDataFrame([(p, y, int(p > 0.5)) for p, y in rows], "probability double, target int, prediction int")
    got = M.accuracy_and_auc(df).first()
    assert got.auc == pytest.approx(brute_auc(rows), abs=1e-12)
    assert got.accuracy == pytest.approx(sum(int(p > 0.5) == y for p, y in rows) / len(rows))


def test_calibration_against_brute_force(spark):
    import pandas as pd

    rng = random.Random(4)
    rows = [(rng.random(), rng.randint(0, 1)) for _ in range(400)] + [(1.0, 1), (0.0, 0)]
    got = M.calibration(spark.createDataFrame(rows, "probability double, target int")).toPandas().set_index("bin")
    frame = pd.DataFrame(rows, columns=["p", "y"])
    frame["bin"] = (frame.p * 10).astype(int).clip(upper=9)
    for b, g in frame.groupby("bin"):
        assert got.loc[b, "rows"] == len(g)
        assert got.loc[b, "mean_probability"] == pytest.approx(g.p.mean())
        assert got.loc[b, "observed_rate"] == pytest.approx(g.y.mean())
        assert got.loc[b, "lower"] == pytest.approx(b / 10)
