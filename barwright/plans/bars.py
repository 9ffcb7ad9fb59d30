"""Bar-table jobs: the canonical series, features, selections and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import bars as B
from barwright.operators import features as FT
from barwright.schemas import BAR_SCHEMA
from barwright.session import job_dir, table_home
from barwright.sources.sinks import next_output, publish, read_csv, write_parquet, write_sorted_csv
from barwright.sources.tables import read_bar_store, read_table


def load_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical bar series of the stored table, computed on the fly (nothing written)."""
    return B.canonical_bars(read_bar_store(spark, tables_dir))


def canonical_bar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the stored bars into one bar per ticker and UTC day and write the table."""
    path = f"{job_dir(spark, 'canonical_bars')}/bars"
    return write_parquet(load_canonical(spark, tables_dir), path)


def next_day_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten next-day features and label per ticker and day; written as a table."""
    path = f"{job_dir(spark, 'next_day_features')}/features"
    return write_parquet(FT.next_day_features(load_canonical(spark, tables_dir)), path)


def same_day_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven research features and the same-day label per ticker and day."""
    return FT.same_day_features(load_canonical(spark, tables_dir))


def newest_first_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day feature formulas over each ticker's bars ordered newest first."""
    return FT.next_day_features(load_canonical(spark, tables_dir), descending=True)


def bar_indicator_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indicator for every canonical bar, warm-up rows kept."""
    return FT.indicators(load_canonical(spark, tables_dir))


def intraday_change_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intraday change and up-day label per canonical bar."""
    return B.intraday_change_labels(load_canonical(spark, tables_dir))


def latest_bars_per_ticker_table(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The newest ``n`` canonical bars of every ticker."""
    return B.latest_bars_per_ticker(load_canonical(spark, tables_dir), n)


def latest_bars_global_table(spark: SparkSession, tables_dir: str, n: int = 2000) -> DataFrame:
    """The newest ``n`` canonical bars of the whole table."""
    return B.latest_bars_global(load_canonical(spark, tables_dir), n)


def watchlist_bar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical bars of the active watchlist tickers."""
    watchlist = read_table(spark, tables_dir, "watchlist", ["ticker", "active"])
    return B.watchlist_bars(load_canonical(spark, tables_dir), watchlist)


def sorted_bar_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export canonical bars as one headed CSV ordered by ticker and time; returns what was written."""
    out = next_output(spark, table_home(spark, "outputs", "export_sorted_bars", tables_dir))
    write_sorted_csv(load_canonical(spark, tables_dir), f"{out}/bars_csv", ["ticker", "timestamp"])
    publish(spark, out)
    return read_csv(spark, f"{out}/bars_csv", BAR_SCHEMA)


# --- The same results in SQL over views named after the tables -------------

# One bar per ticker and UTC day: latest timestamp, then greatest close, open,
# volume (NULL lowest); NaN read as NULL; stamped at UTC midnight.
CANONICAL_BARS_SQL = """
SELECT ticker, make_timestamp(dnum * 86400000000) AS timestamp, open, close, volume
FROM (
  SELECT ticker, dnum, open, close, volume,
         row_number() OVER (PARTITION BY ticker, dnum
                            ORDER BY ts DESC, close DESC NULLS LAST, open DESC NULLS LAST,
                                     volume DESC NULLS LAST) AS rn
  FROM (
    SELECT ticker, timestamp AS ts,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           CAST(floor(epoch_us(timestamp) / 86400000000) AS BIGINT) AS dnum
    FROM bar_store
  ) s
) r
WHERE rn = 1
"""


def indicators_sql(order: str = "ASC", label: str = "next_day") -> str:
    """All indicators over canonical bars, per ticker in the given time order."""
    target = (
        "CASE WHEN is_last THEN NULL WHEN next_return > 0 THEN 1 ELSE 0 END"
        if label == "next_day" else "CASE WHEN return > 0 THEN 1 ELSE 0 END"
    )
    return f"""
WITH canonical AS ({CANONICAL_BARS_SQL}),
s1 AS (
  SELECT *,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY timestamp {order}
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_,
    last_value(volume IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY timestamp {order}
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma5,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
    CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS volume_ma20,
    lead(timestamp) OVER w IS NULL AS is_last
  FROM canonical
  WINDOW w AS (PARTITION BY ticker ORDER BY timestamp {order}),
         w5 AS (PARTITION BY ticker ORDER BY timestamp {order} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY timestamp {order} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
s2 AS (
  SELECT *,
    CASE WHEN lag(c_, 1) OVER w = 0 THEN NULL ELSE c_ / lag(c_, 1) OVER w - 1 END AS return,
    CASE WHEN lag(c_, 5) OVER w = 0 THEN NULL ELSE c_ / lag(c_, 5) OVER w - 1 END AS momentum_5d,
    CASE WHEN lag(v_, 1) OVER w = 0 THEN NULL ELSE v_ / lag(v_, 1) OVER w - 1 END AS volume_change_1d
  FROM s1
  WINDOW w AS (PARTITION BY ticker ORDER BY timestamp {order})
),
s3 AS (
  SELECT *,
    lag(return) OVER w AS return_lag1,
    CASE WHEN count(return) OVER w5 = 5 THEN stddev_samp(return) OVER w5 END AS volatility_5d,
    CASE WHEN count(return) OVER w20 = 20 THEN stddev_samp(return) OVER w20 END AS volatility_20d,
    lead(return) OVER w AS next_return
  FROM s2
  WINDOW w AS (PARTITION BY ticker ORDER BY timestamp {order}),
         w5 AS (PARTITION BY ticker ORDER BY timestamp {order} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY timestamp {order} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT ticker, timestamp, open, close, volume, return, return_lag1, volatility_5d, volatility_20d,
       momentum_5d, ma5, ma20, ma5 - ma20 AS ma5_ma20_diff,
       CASE WHEN volume_ma20 = 0 THEN NULL ELSE volume / volume_ma20 END AS volume_ratio_20,
       volume_change_1d,
       CAST(CASE WHEN close > ma20 THEN 1 ELSE 0 END AS INTEGER) AS price_above_ma20,
       CAST(isodow(timestamp) - 1 AS INTEGER) AS weekday,
       CAST(dayofmonth(timestamp) AS INTEGER) AS day_of_month,
       volume_ma20,
       CAST({target} AS INTEGER) AS target
FROM s3
"""


_NEXT_DAY_COMPLETE = """
WHERE return_lag1 IS NOT NULL AND volatility_5d IS NOT NULL AND volatility_20d IS NOT NULL
  AND momentum_5d IS NOT NULL AND ma5_ma20_diff IS NOT NULL AND volume_ratio_20 IS NOT NULL
  AND volume_change_1d IS NOT NULL
"""

NEXT_DAY_COLUMNS_SQL = """ticker, timestamp, open, close, volume, return, return_lag1, volatility_5d,
  volatility_20d, momentum_5d, ma5, ma20, ma5_ma20_diff, volume_ratio_20, volume_change_1d,
  price_above_ma20, weekday, day_of_month, target"""

BAR_INDICATORS_SQL = indicators_sql()

# Next-day features with warm-up rows dropped.
NEXT_DAY_FEATURES_SQL = f"SELECT {NEXT_DAY_COLUMNS_SQL} FROM ({indicators_sql()}) i {_NEXT_DAY_COMPLETE}"

NEXT_DAY_FEATURES_NEWEST_FIRST_SQL = (
    f"SELECT {NEXT_DAY_COLUMNS_SQL} FROM ({indicators_sql('DESC')}) i {_NEXT_DAY_COMPLETE}"
)

SAME_DAY_FEATURES_SQL = (
    f"SELECT * FROM ({indicators_sql(label='same_day')}) i {_NEXT_DAY_COMPLETE} AND return IS NOT NULL"
)

INTRADAY_CHANGE_LABELS_SQL = f"""
SELECT ticker, timestamp, open, close, close - open AS change,
       CAST(CASE WHEN close > open THEN 1 ELSE 0 END AS INTEGER) AS winner
FROM ({CANONICAL_BARS_SQL}) c
"""

LATEST_BARS_PER_TICKER_SQL = f"""
SELECT ticker, timestamp, open, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY timestamp DESC) AS rn
  FROM ({CANONICAL_BARS_SQL}) c
) r WHERE rn <= 1000
"""

LATEST_BARS_GLOBAL_SQL = f"""
SELECT ticker, timestamp, open, close, volume
FROM ({CANONICAL_BARS_SQL}) c
ORDER BY timestamp DESC, ticker ASC
LIMIT 2000
"""

WATCHLIST_BARS_SQL = f"""
SELECT c.* FROM ({CANONICAL_BARS_SQL}) c
WHERE c.ticker IN (SELECT upper(trim(ticker)) FROM watchlist WHERE active)
"""

EXPORT_SORTED_BARS_SQL = CANONICAL_BARS_SQL
