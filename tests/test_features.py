"""Feature windows on hand-made series."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barwright.operators import bars as B
from barwright.operators import features as FT

SCHEMA = "ticker string, timestamp timestamp, open double, close double, volume double"


def day(i: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=i)


def ramp(ticker="R", scale=1.0, n=25):
    return [(ticker, day(i), (99.5 + i) * scale, (100.0 + i) * scale, 1000.0 + 10 * i) for i in range(n)]


def test_ramp_first_surviving_row(spark):
    out = FT.next_day_features(spark.createDataFrame(ramp(), SCHEMA)).orderBy("timestamp").toPandas()
    assert len(out) == 5
    first = out.iloc[0]
    assert first.timestamp == dt.datetime(2024, 1, 21)
    expected = {"return": 0.008403, "return_lag1": 0.008475, "volatility_5d": 0.000116,
                "volatility_20d": 0.000496, "momentum_5d": 0.043478, "ma5_ma20_diff": 7.5,
                "volume_ratio_20": 1.085973, "volume_change_1d": 0.008403}
    for col, value in expected.items():
        assert first[col] == pytest.approx(value, abs=5e-7), col
    assert (first.price_above_ma20, first.weekday, first.day_of_month, first.target) == (1, 6, 21, 1)
    assert out.iloc[-1].target is None or out["target"].isna().iloc[-1]


def test_second_ticker_and_row_order_change_nothing(spark):
    rows = ramp() + ramp("T", 10.0)
    random.Random(7).shuffle(rows)
    both = FT.next_day_features(spark.createDataFrame(rows, SCHEMA).repartition(3))
    alone = FT.next_day_features(spark.createDataFrame(ramp(), SCHEMA))
    assert both.where("ticker = 'T'").count() == 5
    left = both.where("ticker = 'R'").orderBy("timestamp").toPandas()
    right = alone.orderBy("timestamp").toPandas()
    assert left.equals(right)


def test_newest_first_keeps_earliest_days_with_negative_returns(spark):
    out = FT.next_day_features(spark.createDataFrame(ramp(), SCHEMA), descending=True).toPandas()
    assert len(out) == 5
    assert sorted(out.timestamp) == [day(i) for i in range(5)]
    assert (out["return"] < 0).all()
    assert out.loc[out.timestamp == day(0), "target"].isna().all()


def test_short_series_has_no_feature_rows(spark):
    assert FT.next_day_features(spark.createDataFrame(ramp(n=20), SCHEMA)).count() == 0


def test_null_close_is_carried_for_returns_but_not_means(spark):
    rows = [("N", day(0), 1.0, 100.0, 5.0), ("N", day(1), 1.0, None, 5.0), ("N", day(2), 1.0, 102.0, 5.0)]
    out = FT.indicators(spark.createDataFrame(rows, SCHEMA)).orderBy("timestamp").toPandas()
    assert out["return"].isna().iloc[0]
    assert out["return"].iloc[1] == 0.0
    assert out["return"].iloc[2] == pytest.approx(0.02)


def test_zero_volume_gives_null_change_not_error(spark):
    rows = [("Z", day(i), 1.0, 1.0 + i, 0.0 if i == 3 else 100.0) for i in range(6)]
    out = FT.indicators(spark.createDataFrame(rows, SCHEMA)).orderBy("timestamp").toPandas()
    assert out["volume_change_1d"].iloc[3] == -1.0
    assert out["volume_change_1d"].isna().iloc[4]


def test_warm_up_flag_is_zero_not_null(spark):
    out = FT.indicators(spark.createDataFrame(ramp(n=10), SCHEMA)).toPandas()
    assert (out["price_above_ma20"] == 0).all()
    assert out["ma20"].isna().all()


def test_same_day_label_is_sign_of_own_return(spark):
    out = FT.same_day_features(spark.createDataFrame(ramp(), SCHEMA)).toPandas()
    assert len(out) == 5 and (out["target"] == (out["return"] > 0).astype(int)).all()


def test_canonical_keeps_latest_row_of_day_and_is_idempotent(spark):
    rows = [("D", dt.datetime(2024, 3, 1, 6), 1.0, 10.0, 5.0),
            ("D", dt.datetime(2024, 3, 1, 18), 2.0, 11.0, float("nan")),
            ("D", dt.datetime(2024, 3, 2, 0), 3.0, 12.0, 7.0),
            ("D", dt.datetime(2024, 3, 2, 0), 3.0, 12.0, 7.0)]
    once = B.canonical_bars(spark.createDataFrame(rows, SCHEMA))
    got = once.orderBy("timestamp").toPandas()
    assert list(got.timestamp) == [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)]
    assert got.close.tolist() == [11.0, 12.0] and got.volume.isna().iloc[0]
    twice = B.canonical_bars(once).orderBy("timestamp").toPandas()
    assert twice.equals(got)


def test_latest_bars_per_ticker_and_global(spark):
    df = spark.createDataFrame(ramp() + ramp("T", 2.0, n=3), SCHEMA)
    per = B.latest_bars_per_ticker(df, 4).groupBy("ticker").agg(F.count("*").alias("n"), F.min("timestamp").alias("m"))
    got = {r.ticker: (r.n, r.m) for r in per.collect()}
    assert got == {"R": (4, day(21)), "T": (3, day(0))}
    top = B.latest_bars_global(df, 3).toPandas()
    assert list(zip(top.ticker, top.timestamp)) == [("R", day(24)), ("R", day(23)), ("R", day(22))]
