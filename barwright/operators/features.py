"""Technical indicators of a daily bar series, per ticker.

Every window is partitioned by ticker and ordered by time, and frames count
rows (the current row included). All windows share one partitioning and
ordering, so Spark plans one shuffle and one sort for the whole block. A
ticker holds at most one bar per calendar day, so the rows of one window
partition are bounded by the length of its history, not by the data volume.

Definitions (``c`` is close carried forward over NULLs, ``v`` the same for
volume, ``lag(x, k)`` the value k rows earlier):

* ``return`` = c / lag(c, 1) - 1, ``momentum_5d`` = c / lag(c, 5) - 1,
  ``volume_change_1d`` = v / lag(v, 1) - 1; NULL when the base is NULL or 0.
* ``return_lag1``: the previous row's return.
* ``volatility_5d`` / ``volatility_20d``: sample standard deviation of the last
  5 / 20 returns; ``ma5`` / ``ma20``: mean of the last 5 / 20 raw closes;
  ``volume_ma20``: mean of the last 20 volumes. Each NULL unless all values of
  its frame are present.
* ``ma5_ma20_diff`` = ma5 - ma20; ``price_above_ma20`` = 1 if close > ma20
  else 0 (0 during warm-up); ``volume_ratio_20`` = volume / volume_ma20.
* ``weekday`` (Monday = 0) and ``day_of_month`` of the UTC date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import full_window, relative_change, utc_date
from barwright.operators.bars import conform_columns
from barwright.schemas import BAR_SCHEMA

# Feature order of the next-day model.
NEXT_DAY_FEATURES = [
    "return_lag1", "volatility_5d", "volatility_20d", "momentum_5d", "price_above_ma20",
    "ma5_ma20_diff", "volume_ratio_20", "volume_change_1d", "weekday", "day_of_month",
]
# Feature order of the same-day research model.
SAME_DAY_FEATURES = ["return", "weekday", "day_of_month"] + NEXT_DAY_FEATURES[:8]

INDICATOR_COLUMNS = [
    "ticker", "timestamp", "open", "close", "volume", "return", "return_lag1",
    "volatility_5d", "volatility_20d", "momentum_5d", "ma5", "ma20", "ma5_ma20_diff",
    "volume_ratio_20", "volume_change_1d", "price_above_ma20", "weekday", "day_of_month",
    "volume_ma20", "target",
]


def _order(descending: bool) -> Column:
    return F.col("timestamp").desc() if descending else F.col("timestamp").asc()


def indicators(bars: DataFrame, descending: bool = False, label: str = "next_day") -> DataFrame:
    """All indicators for every bar, warm-up rows kept (values NULL there).

    ``descending=True`` orders each ticker newest first, so every "earlier
    row" is the next later day. ``label`` is ``"next_day"`` (1 if the next
    row's return is positive, NULL on the last row) or ``"same_day"`` (1 if
    this row's return is positive, else 0). A ``return`` or ``target`` column
    that ``bars`` brings is kept and used in place of the computed one.
    """
    supplied = [c for c in ("return", "target") if c in bars.columns]
    w = Window.partitionBy("ticker").orderBy(_order(descending))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w5 = w.rowsBetween(-4, Window.currentRow)
    w20 = w.rowsBetween(-19, Window.currentRow)

    carried = bars.select(
        "ticker", "timestamp", "open", "close", "volume",
        F.last("close", ignorenulls=True).over(upto).alias("_c"),
        F.last("volume", ignorenulls=True).over(upto).alias("_v"),
        *[F.col(c).alias(f"_{c}") for c in supplied],
    )
    with_returns = carried.select(
        "*",
        (F.col("_return") if "return" in supplied else relative_change(F.col("_c"), F.lag("_c", 1).over(w))).alias("return"),
        relative_change(F.col("_c"), F.lag("_c", 5).over(w)).alias("momentum_5d"),
        relative_change(F.col("_v"), F.lag("_v", 1).over(w)).alias("volume_change_1d"),
        full_window(F.avg, "close", w5, 5).alias("ma5"),
        full_window(F.avg, "close", w20, 20).alias("ma20"),
        full_window(F.avg, "volume", w20, 20).alias("volume_ma20"),
        F.lead("timestamp", 1).over(w).isNull().alias("_last"),
    )
    day = utc_date("timestamp")
    out = with_returns.select(
        "*",
        F.lag("return", 1).over(w).alias("return_lag1"),
        full_window(F.stddev_samp, "return", w5, 5).alias("volatility_5d"),
        full_window(F.stddev_samp, "return", w20, 20).alias("volatility_20d"),
        F.lead("return", 1).over(w).alias("_next_return"),
        (F.col("ma5") - F.col("ma20")).alias("ma5_ma20_diff"),
        F.try_divide(F.col("volume"), F.col("volume_ma20")).alias("volume_ratio_20"),
        F.when(F.col("close") > F.col("ma20"), 1).otherwise(0).cast("int").alias("price_above_ma20"),
        F.weekday(day).cast("int").alias("weekday"),
        F.dayofmonth(day).cast("int").alias("day_of_month"),
    )
    if label == "next_day":
        target = F.when(F.col("_last"), F.lit(None)).when(F.col("_next_return") > 0, 1).otherwise(0)
    elif label == "same_day":
        target = F.when(F.col("return") > 0, 1).otherwise(0)
    else:
        raise ValueError(f"unknown label {label!r}")
    if "target" in supplied:
        target = F.col("_target")
    return out.withColumn("target", target.cast("int")).select(*INDICATOR_COLUMNS)


def _complete(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def next_day_features(bars: DataFrame, descending: bool = False) -> DataFrame:
    """Ten features and the next-day label; rows with any missing feature dropped.

    The last bar of each ticker keeps a NULL label: it is scored, not trained on.
    """
    ind = indicators(bars, descending=descending, label="next_day")
    return _complete(ind, NEXT_DAY_FEATURES).drop("volume_ma20")


def same_day_features(bars: DataFrame) -> DataFrame:
    """Eleven features (``return`` included) and the same-day label."""
    ind = indicators(bars, label="same_day")
    return _complete(ind, SAME_DAY_FEATURES)


def features_of_delivered_table(table: DataFrame) -> DataFrame:
    """Same-day features of a table as someone delivers it: headers in any spelling, returns and labels optional.

    A supplied ``return`` or ``target`` is kept; other bar columns may be missing and count as NULL.
    Raises ``ValueError`` without a timestamp, or with neither returns nor open and close prices.
    """
    bars = conform_columns(table)
    for field in BAR_SCHEMA:
        if field.name not in bars.columns:
            bars = bars.withColumn(field.name, F.lit(None).cast(field.dataType))
    return same_day_features(bars)
