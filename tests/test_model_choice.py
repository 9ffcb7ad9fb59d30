"""Model selection on the newest days."""

import datetime as dt
import os
import random
import uuid

import pytest

from barwright.operators import features as FT
from barwright.operators import models as MD
from barwright.plans import model_choice as MC


def test_split_keeps_whole_days_and_leaves_out_rows_whose_label_looks_ahead(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(ticker, start + dt.timedelta(days=i)) for i in range(10) for ticker in "ABC"] + [("D", start)]
    train, test = MC.newest_days_split(spark.createDataFrame(rows, "ticker string, timestamp timestamp"))
    # 31 rows: three whole days of three are at most 30 %, four would be more.
    assert {r.timestamp.day for r in test.collect()} == {8, 9, 10} and test.count() == 9
    assert sorted(train.collect()) == [(t, start + dt.timedelta(days=i)) for t in "ABC" for i in range(6)]
    one_day = spark.createDataFrame([(t, start) for t in "ABC"], "ticker string, timestamp timestamp")
    assert [side.count() for side in MC.newest_days_split(one_day)] == [0, 0]


def test_best_candidate_is_fitted_on_all_rows_and_saved(spark, scratch):
    """Prices made up for the test: a rise follows a fall, which is the opposite of the naive forecast."""
    rng, rows = random.Random(3), []
    for ticker in ("AA", "BB"):
        price = 50.0
        for i in range(220):
            before, price = price, price * (1 + (1 if i % 2 else -1) * rng.uniform(0.001, 0.02))
            rows.append((ticker, dt.datetime(2023, 1, 1) + dt.timedelta(days=i), before, price, float(rng.randint(1_000, 5_000))))
    features = FT.next_day_features(spark.createDataFrame(rows, "ticker string, timestamp timestamp, open double, close double, volume double"))
    small = MD.ForestSettings(num_trees=5, max_depth=4)
    candidates = {"b": lambda r: MD.fit_forest(r, FT.NEXT_DAY_FEATURES, small), "a": lambda r: MD.fit_forest(r, FT.NEXT_DAY_FEATURES, small),
                  "logistic": lambda r: MD.fit_logistic(r.limit(3), FT.NEXT_DAY_FEATURES, "target")}
    path = os.path.join(scratch, f"choice-{uuid.uuid4().hex}")
    got = {r.model: r for r in MC.choose_model(spark, features, path, candidates).collect()}
    assert [m for m, r in got.items() if r.chosen] == ["a"] and got["a"].auc > 0.9
    assert got["persistence"].accuracy < 0.1 and got["persistence"].auc < 0.1
    assert {(r.n_train + r.n_test) for r in got.values()} == {features.where("target is not null").count() - 2}
    assert MD.load_manifest(spark, path)["feature_columns"] == FT.NEXT_DAY_FEATURES
    assert MD.score(MD.load_model(path), features).count() == features.count()
    with pytest.raises(MD.TrainingRefused):
        MC.choose_model(spark, features.limit(50), path, candidates)
