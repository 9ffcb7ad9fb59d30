"""Places of rows within groups that may hold most of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.session import checkpoint_root


def rank_rows(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` with ``low``, each row's place in its ``group`` by ``order`` (from 0), and ``size``, the group's rows.

    Rows are sorted in ranges over both columns, whatever the groups' sizes, and only the ranges' counts are
    added up by group. ``order`` must be unique within a group, and neither column null. The sorted rows are
    checkpointed, so that places stay the same if a task runs again."""
    checkpoint_root(rows.sparkSession)
    placed = rows.repartitionByRange(group, order).sortWithinPartitions(group, order).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")).checkpoint()
    counts = placed.groupBy(group, "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(whole).alias("size"))
    return placed.join(counts, [group, "_range"]).withColumn("low", F.col("_at") + F.col("_shift")).drop("_range", "_at", "_shift")
