"""Column conformance, named tables, bounded joins and the planned daily ingest."""

import datetime as dt
import os
import uuid

import pytest

from barwright.operators import bars as B
from barwright.operators.joins import join_small
from barwright.sources.sinks import save_table

BARS = "ticker string, timestamp timestamp, open double, close double, volume double"
WATCH = "ticker string, backfill_days int, start_date date, end_date date, active boolean, added_at timestamp"
TRADES = "trade_id long, ticker string, ts timestamp, price double, size long, received_at timestamp"


def test_conform_columns(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "` Timestamp ` int, `OPEN` double, `Close` double")
    assert B.conform_columns(df).columns == ["timestamp", "open", "close"]
    with pytest.raises(ValueError):
        B.conform_columns(spark.createDataFrame([(1, 2.0)], "timestamp int, open double"))
    with pytest.raises(ValueError):
        B.conform_columns(spark.createDataFrame([(1.0, 2.0)], "open double, close double"))
    kept = B.conform_columns(spark.createDataFrame([(1, 0.1, 1)], "TIMESTAMP int, Return double, target int"))
    assert kept.columns == ["timestamp", "return", "target"]
    text = spark.createDataFrame([("2024-09-03T00:00:00Z", 1.0, 2.0)], "Timestamp string, open double, close double")
    assert B.conform_columns(text).first().timestamp == dt.datetime(2024, 9, 3)
    bad = spark.createDataFrame([("yesterday", 1.0, 2.0)], "timestamp string, open double, close double")
    with pytest.raises(Exception):
        B.conform_columns(bad).collect()


def test_save_table_requires_a_schema(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        save_table(df, "only_table")
    name = f"bw_{uuid.uuid4().hex[:8]}.predictions"
    assert save_table(df, name).count() == 1
    assert save_table(df.union(df), name).count() == 2


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([("HOT", i) for i in range(300)] + [("COLD", i) for i in range(5)]
                                + [("NONE", 1)], "ticker string, n int")
    small = spark.createDataFrame([("HOT", "h"), ("COLD", "c")], "ticker string, tag string")
    for how in ("inner", "left_semi", "left_anti"):
        plain = sorted(big.join(small, ["ticker"], how).collect())
        salted = sorted(join_small(big, small, ["ticker"], how, max_broadcast_rows=0, salt_buckets=8).collect())
        assert salted == plain


def test_salted_join_spreads_a_hot_key_over_tasks(spark):
    from pyspark.sql import functions as F

    big = spark.range(3000).select(F.lit("HOT").alias("ticker"), F.col("id").alias("n"))
    small = spark.createDataFrame([("HOT", "h")], "ticker string, tag string")
    # Keep the shuffle as planned: no runtime merging of small partitions, no automatic broadcast.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_small(big, small, ["ticker"], max_broadcast_rows=0, salt_buckets=8)
        tasks = joined.select(F.spark_partition_id().alias("p")).distinct().count()
        assert joined.count() == 3000 and tasks > 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_a_model_that_knows_class_0_only_gives_class_1_no_chance(spark):
    from barwright.operators import models

    rows = spark.createDataFrame([(float(i), 0) for i in range(20)], "x double, target int")
    model = models.fit_forest(rows, ["x"], models.ForestSettings())
    assert {(r.probability, r.prediction) for r in models.score(model, rows).collect()} == {(0.0, 0)}
