"""Seeded train/test assignment that does not depend on row order or partitioning.

Each row gets a 63-bit hash of ``(seed, key columns)``. Within each class
(and each group, for per-group splits), the rows with the smallest hashes,
ties by the key columns, go to the test side.

How many: every group sends ``ceil(share * n)`` rows to test; each class first
gets ``floor(share * n_c)`` and the few rows still needed go to the classes
with the largest fractional remainders, so every class is within 1 of its
exact share. The arithmetic is exact decimal arithmetic in Spark, so that
``ceil(0.3 * 10)`` is 3, not 4, and nothing is collected to the driver.

Which rows, without sorting a whole class in one task: the top 16 hash bits
define 65,536 buckets; rows are counted per (group, class, bucket) with a
partial aggregation; running totals over those counts locate the one boundary
bucket per class; rows below it go to test, rows above it to train, and only
the rows inside the boundary bucket are ranked.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def _hash(seed: int, keys: list[str]):
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.shiftrightunsigned(h, 1)  # non-negative, so signed order is the hash order


def test_counts(counts: DataFrame, share: Decimal, part: list[str]) -> DataFrame:
    """Add ``_want`` (test rows) to per-class counts ``_nc`` of every group in ``part``."""
    exact = F.lit(share).cast("decimal(20,10)") * F.col("_nc").cast("decimal(20,0)")
    group = Window.partitionBy(*part) if part else Window.partitionBy()
    total = F.ceil(F.lit(share).cast("decimal(20,10)") * F.sum("_nc").over(group).cast("decimal(20,0)"))
    with_base = (counts.withColumn("_base", F.floor(exact).cast("long"))
                 .withColumn("_rem", exact - F.floor(exact))
                 .withColumn("_extra", total.cast("long") - F.sum("_base").over(group)))
    by_rem = group.orderBy(F.col("_rem").desc(), F.col("_class").asc())
    return (with_base.withColumn("_want", F.col("_base") + (F.row_number().over(by_rem) <= F.col("_extra")).cast("long"))
            .drop("_base", "_rem", "_extra"))


def assign_split(df: DataFrame, test_share: float, seed: int = 42, label: str | None = None,
                 keys: tuple[str, ...] = ("ticker", "timestamp"), group: list[str] | None = None) -> DataFrame:
    """Add ``side`` ('train' or 'test'); stratified by ``label`` and done per ``group`` when given."""
    keys, part = list(keys), list(group or [])
    share = Decimal(str(test_share))
    hashed = (df.withColumn("_class", F.col(label) if label else F.lit(0))
              .withColumn("_h", _hash(seed, keys))
              .withColumn("_bucket", F.shiftright(F.col("_h"), 63 - BUCKET_BITS)))
    cls = part + ["_class"]
    counts = hashed.groupBy(*cls, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wanted = test_counts(counts.groupBy(*cls).agg(F.sum("_n").alias("_nc")), share, part)

    order = Window.partitionBy(*cls).orderBy("_bucket")
    running = (counts.join(wanted, cls)
               .withColumn("_after", F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_before", F.col("_after") - F.col("_n")))
    boundary = (running.where((F.col("_before") < F.col("_want")) & (F.col("_after") >= F.col("_want")))
                .select(*cls, F.col("_bucket").alias("_edge"), (F.col("_want") - F.col("_before")).alias("_take")))
    # One row per class: without groups it is small enough to send everywhere.
    joined = hashed.join(boundary if part else F.broadcast(boundary), cls, "left")
    inside = F.coalesce(F.col("_bucket") == F.col("_edge"), F.lit(False))
    below = F.coalesce(F.col("_bucket") < F.col("_edge"), F.lit(False))
    decided = joined.where(~inside).withColumn("_test", below)
    rank_w = Window.partitionBy(*cls).orderBy("_h", *keys)
    ranked = (joined.where(inside)
              .withColumn("_test", F.row_number().over(rank_w) <= F.col("_take")))
    return (decided.unionByName(ranked)
            .withColumn("side", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")))
            .drop("_class", "_h", "_bucket", "_edge", "_take", "_test"))
