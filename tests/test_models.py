"""Model training, persistence and scoring invariants on generated bars with a planted signal."""

import datetime as dt
import math
import os
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.operators import features as FT
from barwright.operators import grouped_forests as GF
from barwright.operators import metrics as M
from barwright.operators import models as MD
from barwright.plans import models as PM

BARS = "ticker string, timestamp timestamp, open double, close double, volume double"


def random_walk(spark, tickers=("AA", "BB"), days=160, seed=11):
    rng = random.Random(seed)
    rows = []
    for t in tickers:
        price = 50.0
        for i in range(days):
            open_ = price
            price = max(1.0, price * (1 + rng.gauss(0, 0.02)))
            rows.append((t, dt.datetime(2023, 1, 1) + dt.timedelta(days=i), open_, price,
                         float(rng.randint(1_000, 5_000))))
    return spark.createDataFrame(rows, BARS)


SMALL = MD.ForestSettings(num_trees=8, max_depth=4)


def test_train_save_reload_and_score(spark, scratch):
    bars = random_walk(spark)
    path = os.path.join(scratch, f"model-{uuid.uuid4().hex}")
    metrics = PM.train_next_day_forest(spark, FT.next_day_features(bars), path, SMALL).first()
    n = FT.next_day_features(bars).where("target IS NOT NULL").count()
    assert metrics.n_test == math.ceil(round(0.3 * n, 9)) and metrics.n_train + metrics.n_test == n
    assert 0 <= metrics.accuracy <= 1 and 0 <= metrics.auc <= 1
    manifest = MD.load_manifest(spark, path)
    assert manifest["feature_columns"] == FT.NEXT_DAY_FEATURES
    assert (manifest["model_type"], manifest["n_estimators"], manifest["class_weight"]) == (
        "RandomForestClassifier", 8, "balanced")
    first = PM.score_all_bars(bars, path, "2024-01-01").orderBy("ticker", "timestamp").toPandas()
    again = PM.score_all_bars(bars, path, "2024-01-01").orderBy("ticker", "timestamp").toPandas()
    assert first.equals(again)
    assert first.probability.between(0, 1).all()
    assert ((first.probability > 0.5).astype(int) == first.prediction).all()
    recent = PM.score_recent_bars(bars, path, "2024-01-01", n=60).toPandas()
    assert recent.groupby("ticker").size().max() <= 60 - 20
    assert list(recent.columns) == PM.PREDICTION_COLUMNS


def test_training_is_refused_below_the_minimum(spark, scratch):
    bars = random_walk(spark, tickers=("AA",), days=60)
    path = os.path.join(scratch, f"model-{uuid.uuid4().hex}")
    with pytest.raises(MD.TrainingRefused):
        PM.train_next_day_forest(spark, FT.next_day_features(bars), path, SMALL)
    assert not os.path.exists(path)


def test_research_forest_importances_and_reports(spark, scratch):
    bars = random_walk(spark)
    out = os.path.join(scratch, f"research-{uuid.uuid4().hex}")
    preds = PM.research_same_day_forest(spark, bars, out, "2024-01-01", 1000, SMALL).toPandas()
    assert len(preds) == FT.same_day_features(bars).count()
    assert (preds.prediction == preds.actual_target).mean() > 0.9  # the label leaks from the return
    imp = spark.read.parquet(f"{out}/importances").toPandas()
    assert len(imp) == 11 and (imp.importance >= 0).all() and abs(imp.importance.sum() - 1) < 1e-9
    cells = spark.read.parquet(f"{out}/confusion").toPandas()
    assert len(cells) == 4 and cells["count"].sum() == len(preds)


def direct_logistic(x, y, c=1.0):
    """Newton's method on 0.5 * w^2 + C * sum(logloss), intercept unpenalised."""
    X = np.column_stack([x, np.ones_like(x)])
    beta = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = c * X.T @ (p - y) + np.array([beta[0], 0.0])
        hess = c * (X.T * (p * (1 - p))) @ X + np.diag([1.0, 0.0])
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_direct_solution(spark, scratch):
    bars = random_walk(spark, days=200)
    path = os.path.join(scratch, f"logit-{uuid.uuid4().hex}")
    out = PM.train_winner_logistic(spark, bars, path).first()
    assert out.coefficient > 0 and out.accuracy > 0.9
    from barwright.operators import bars as B
    from barwright.operators.splits import assign_split

    rows = (B.intraday_change_labels(bars).where("change IS NOT NULL")
            .select("ticker", "timestamp", "change", "winner"))
    train = assign_split(rows, 0.2, 42).where("side = 'train'").toPandas()
    coef, intercept = direct_logistic(train.change.to_numpy(), train.winner.to_numpy().astype(float))
    assert out.coefficient == pytest.approx(coef, rel=1e-3)
    assert out.intercept == pytest.approx(intercept, abs=1e-3)
    scores = PM.score_winner_logistic(bars, path, "2024-01-01").orderBy("change").toPandas()
    assert scores.probability.is_monotonic_increasing


def test_per_ticker_models_never_share_rows(spark, scratch):
    bars = random_walk(spark, tickers=("AA", "BB", "CC"), days=150)
    bars = bars.where(~((F.col("ticker") == "CC") & (F.col("timestamp") > dt.datetime(2023, 3, 1))))
    out = os.path.join(scratch, f"per-ticker-{uuid.uuid4().hex}")
    got = {r.ticker: r for r in PM.per_ticker_forests(spark, FT.next_day_features(bars), out, SMALL).collect()}
    assert set(got) == {"AA", "BB"}
    for t, r in got.items():
        n = FT.next_day_features(bars).where(f"ticker = '{t}' AND target IS NOT NULL").count()
        assert r.n_test == math.ceil(round(0.3 * n, 9)) and r.n_train + r.n_test == n
        assert os.path.isdir(f"{out}/models/ticker={t}")


def test_ticker_forests_agree_with_single_fits(spark, scratch):
    """The label follows two features, with every tenth one flipped; both learners have to find that."""
    rng = np.random.default_rng(8)
    x = rng.standard_normal((800, 4)).round(2)
    y = ((x[:, 0] + x[:, 2] > 0.3) ^ (rng.random(800) < 0.1)).astype(int)
    names = ["a", "b", "c", "d"]
    rows = spark.createDataFrame([("AB"[i % 2], dt.datetime(2020, 1, 1) + dt.timedelta(days=i), *map(float, v), int(t))
                                  for i, (v, t) in enumerate(zip(x, y))], f"ticker string, timestamp timestamp, {', '.join(f'{n} double' for n in names)}, target int")
    settings = MD.ForestSettings(num_trees=60, max_depth=6)
    train, test = rows.where("day(timestamp) % 3 > 0"), rows.where("day(timestamp) % 3 = 0")
    together = GF.score_forests(test, GF.fit_forests(train.repartition(5), "ticker", names, settings), "ticker", names).toPandas()
    for ticker, own in together.groupby("ticker"):
        single = MD.score(MD.fit_forest(train.where(F.col("ticker") == ticker), names, settings), test.where(F.col("ticker") == ticker)).toPandas()
        both = own.merge(single, on="timestamp")
        assert len(both) == len(own) == len(single)
        assert (both.probability_x - both.probability_y).abs().mean() < 0.06
        assert abs((both.prediction_x == both.target_x).mean() - (both.prediction_y == both.target_x).mean()) < 0.05


def test_metrics_by_group_equal_those_of_each_group(spark):
    rows = [("AB"[i % 2], round((i * 37 % 100) / 100, 1), i * 7 % 3 % 2) for i in range(90)] + [("C", 0.2, 0), ("C", 0.7, 0)]
    scored = spark.createDataFrame(rows, "ticker string, probability double, target int").withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    for row in M.accuracy_and_auc_by(scored, "ticker").collect():
        own = M.accuracy_and_auc(scored.where(F.col("ticker") == row.ticker)).first()
        assert row.accuracy == pytest.approx(own.accuracy)
        assert row.auc == (None if own.auc is None else pytest.approx(own.auc))


def test_walk_forward_months(spark):
    bars = random_walk(spark, tickers=("AA", "BB", "CC"), days=200)
    got = PM.walk_forward(spark, FT.next_day_features(bars), SMALL).orderBy("month").toPandas()
    assert len(got) > 0 and got.n_train.is_monotonic_increasing
    assert got.accuracy.between(0, 1).all()


def test_a_flat_ticker_gets_its_own_model(spark, scratch):
    flat = random_walk(spark, tickers=("FLAT",), days=200).withColumn("close", F.lit(10.0))
    bars = random_walk(spark, tickers=("AA",), days=200).unionByName(flat)
    out = os.path.join(scratch, f"per-ticker-{uuid.uuid4().hex}")
    got = {r.ticker: r for r in PM.per_ticker_forests(spark, FT.next_day_features(bars), out, SMALL).collect()}
    assert set(got) == {"AA", "FLAT"}
    assert (got["FLAT"].accuracy, got["FLAT"].auc) == (1.0, None)


def test_accuracy_drops_only_for_the_feature_that_decides(spark):
    rows = [(f"T{i % 7}", dt.datetime(2023, 1, 1) + dt.timedelta(days=i), float(i % 2), 1.0, i % 2) for i in range(400)]
    data = spark.createDataFrame(rows, "ticker string, timestamp timestamp, signal double, noise double, target int")
    model = MD.fit_forest(data, ["signal", "noise"], MD.ForestSettings(num_trees=3, max_depth=2, feature_subset="all"))
    drops = {r.feature: r.accuracy_drop for r in MD.accuracy_drops(model, data, ["signal", "noise"]).collect()}
    assert drops["noise"] == 0 and 0.3 < drops["signal"] < 0.7


def test_numbered_rows_keep_their_order_over_partitions(spark):
    rows = MD.numbered(spark.range(1000).repartition(7), F.col("id").desc()).collect()
    assert sorted((r._n, r.id) for r in rows) == [(i, 999 - i) for i in range(1000)]


def test_outlook_ranks_every_ticker_that_can_be_scored(spark, scratch):
    bars = random_walk(spark).unionByName(random_walk(spark, tickers=("NEW",), days=3))
    path = os.path.join(scratch, f"model-{uuid.uuid4().hex}")
    PM.train_next_day_forest(spark, FT.next_day_features(bars), path, SMALL).collect()
    tickers = spark.createDataFrame([("AA",), ("BB",), ("NEW",), ("GONE",)], "ticker string")
    got = {r.ticker: r for r in PM.next_day_outlook(bars, tickers, MD.load_model(path), "2024-01-01").collect()}
    assert set(got) == {"AA", "BB", "NEW"}
    assert (got["NEW"]["rank"], got["NEW"].probability, got["NEW"].prediction) == (None, None, None)
    assert [r.ticker for r in sorted((got["AA"], got["BB"]), key=lambda r: (-r.probability, r.ticker))] == [
        t for _, t in sorted((got[t]["rank"], t) for t in ("AA", "BB"))]
    assert got["AA"].timestamp == dt.datetime(2023, 1, 1) + dt.timedelta(days=159)


def test_backtest_compounds_the_next_bar_of_held_tickers(spark):
    day = [dt.datetime(2023, 1, i) for i in (2, 3, 6)]
    bars = spark.createDataFrame([("A", day[0], 1.0, 10.0, 1.0), ("A", day[1], 1.0, 11.0, 1.0), ("A", day[2], 1.0, 22.0, 1.0),
                                  ("B", day[0], 1.0, 10.0, 1.0), ("B", day[1], 1.0, 5.0, 1.0)], BARS)
    scores = spark.createDataFrame([("A", day[0], 0.9), ("B", day[0], 0.5), ("A", day[1], 0.1), ("B", day[1], 0.9),
                                    ("A", day[2], 0.9)], "ticker string, timestamp timestamp, probability double")
    first, second = PM.backtest(bars, scores).orderBy("date").collect()
    assert (first.date, first.tickers, first.held, second.tickers, second.held) == (day[0].date(), 2, 1, 1, 0)
    assert list(first)[3:] == pytest.approx([-0.2, 0.1, 0.8, 1.1])
    assert list(second)[3:] == pytest.approx([1.0, 0.0, 1.6, 1.1])


def test_supplied_returns_and_labels_are_kept(spark):
    bars = random_walk(spark, tickers=("AA",), days=40).withColumn("return", F.rand(1)).withColumn("target", F.lit(7))
    plain = {r.timestamp: r for r in FT.features_of_delivered_table(bars).collect()}
    untidy = bars.toDF(" Ticker", "TIMESTAMP", "Open ", "Close", "VOLUME", " Return", "Target ")
    assert {r.timestamp: r for r in FT.features_of_delivered_table(untidy).collect()} == plain and len(plain) > 10
    given = {r.timestamp: r["return"] for r in bars.collect()}
    assert all(r["return"] == given[t] and r.target == 7 for t, r in plain.items())
    assert FT.features_of_delivered_table(bars.drop("volume", "open")).count() == 0
    with pytest.raises(ValueError):
        FT.features_of_delivered_table(bars.drop("return", "open"))
