"""Joining a large, possibly skewed table with a small lookup table.

The small side is counted first. Below the row bound it is broadcast, so the
large side is never shuffled. Above it, the large side is spread over salt
buckets by a deterministic hash of each row and the small side is replicated
once per bucket, so a key holding a third of the large side is still split
across ``salt_buckets`` tasks. Each large row meets exactly one copy of the
small side, so inner, semi and anti joins keep their meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 100 MB of lookup rows at a few dozen bytes each.
MAX_BROADCAST_ROWS = 2_000_000
SALT_BUCKETS = 64


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               max_broadcast_rows: int = MAX_BROADCAST_ROWS, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join ``big`` with ``small`` on ``on``: broadcast when ``small`` is within the row bound, salted otherwise."""
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    salted_small = small.withColumn("_salt", salts)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")
