"""Tickers whose returns move together.

Every ticker is compared with every other, so the work grows with the square of their number, but the rows that
Spark moves do not. Tickers are dealt into blocks; each pair of blocks is one task, which multiplies two matrices
of returns and keeps only the closest peers of each ticker.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256
MIN_DAYS = 100


def _correlations(x: np.ndarray, y: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``x`` with each of ``y`` over the days that both have (not NaN), and the number of those days.

    NaN with too few days, or if the returns of either are all equal on them."""
    in_x, in_y = (~np.isnan(m) for m in (x, y))
    a, b = np.where(in_x, x, 0), np.where(in_y, y, 0)
    own, other = in_x.astype(float), in_y.astype(float)
    days = own @ other.T
    n = np.maximum(days, 1)
    sum_a, sum_b = a @ other.T, own @ b.T
    spread_a, spread_b = (a * a) @ other.T - sum_a**2 / n, own @ (b * b).T - sum_b**2 / n
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (a @ b.T - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
    # Rounding can leave equal returns a little spread, so small ones are looked at day by day.
    small = (days >= min_days) & ((spread_a <= 1e-9 * ((a * a) @ other.T)) | (spread_b <= 1e-9 * (own @ (b * b).T)))
    for i, j in zip(*np.nonzero(small), strict=True):
        both = in_x[i] & in_y[j]
        level = np.ptp(x[i, both]) == 0 or np.ptp(y[j, both]) == 0
        found[i, j] = np.nan if level else np.corrcoef(x[i, both], y[j, both])[0, 1]
    return np.where(days >= min_days, np.clip(found, -1, 1), np.nan), days.astype(np.int64)


def ticker_peers(returns: DataFrame, k: int = 10, min_days: int = MIN_DAYS) -> DataFrame:
    """The ``k`` peers of each ticker with the highest correlation of daily returns: ``ticker, peer, rank, correlation, days``.

    ``returns`` holds ``ticker, timestamp, return``, at most one row per ticker and day; rows without a return do not count. Pairs that share
    fewer than ``min_days`` days are left out. Equal correlations rank by the peer's name."""
    series = returns.where("return is not null").groupBy("ticker").agg(F.collect_list(F.struct(F.unix_micros("timestamp").alias("at"), "return")).alias("series"))
    blocks = -(-returns.select("ticker").distinct().count() // BLOCK) or 1
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(key: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
        rows = table.sort_by("ticker")
        names = np.array(rows.column("ticker").to_pylist(), object)
        block = rows.column("own").to_numpy()
        lists = rows.column("series").combine_chunks()
        day, at = np.unique(lists.flatten().field("at").to_numpy(), return_inverse=True)
        matrix = np.full((len(names), len(day)), np.nan)
        matrix[np.repeat(np.arange(len(names)), lists.value_lengths().to_numpy()), at] = lists.flatten().field("return").to_numpy()
        first, second = (np.flatnonzero(block == part.as_py()) for part in key)
        found, days = _correlations(matrix[first], matrix[second], min_days)
        if key[0] == key[1]:
            # Both directions of a pair get the same value.
            found = np.triu(found, 1) + np.triu(found, 1).T
            np.fill_diagonal(found, np.nan)
        out = []
        for value, n, row, column in ((found, days, first, second), (found.T, days.T, second, first))[:1 if key[0] == key[1] else 2]:
            best = np.argsort(-value, axis=1, kind="stable")[:, :k]
            i, j = np.repeat(np.arange(len(row)), best.shape[1]), best.ravel()
            i, j = i[~np.isnan(value[i, j])], j[~np.isnan(value[i, j])]
            out.append(pa.table({"ticker": pa.array(names[row[i]], pa.string()), "peer": pa.array(names[column[j]], pa.string()),
                                 "correlation": value[i, j], "days": n[i, j]}))
        return pa.concat_tables(out)

    pairs = dealt.groupBy(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).applyInArrow(
        compare, "ticker string, peer string, correlation double, days long")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("ticker", "peer", "rank", "correlation", "days")
