"""Ingest jobs: land vendor payloads, validate landing files, upsert bars.

Every upsert job applies its batches in their natural order as one merge of
per-key last values (see ``barwright.operators.upsert``) and reports the rows
loaded and the rows in the table afterwards. Running a job again on the same
table leaves it unchanged.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwright.functions import nan_to_null, utc_date, utc_midnight
from barwright.operators import landing as L
from barwright.operators import trades as TR
from barwright.operators import untyped
from barwright.operators import upsert as U
from barwright.operators import vendor as V
from barwright.operators.bars import canonical_bars, normalized_ticker
from barwright.operators.coverage import gap_fills, ingest_plan, lacking_days
from barwright.operators.joins import join_small
from barwright.plans.bars import CANONICAL_BARS_SQL
from barwright.plans.reports import TRADE_DAILY_BARS_SQL, VENDOR_BARS_SQL, VENDOR_LATEST_BARS_SQL
from barwright.plans.sqlparts import as_utc, day_to_midnight, utc_day
from barwright.schemas import BAR_COLUMNS
from barwright.session import checkpoint_root, job_dir, table_home
from barwright.sources import sinks, storage
from barwright.sources.tables import read_bar_store, read_responses, read_table


def vendor_batch(responses: DataFrame) -> DataFrame:
    """Per-key final values of usable vendor responses applied in fetch order (ties by request_id).

    Volume is truncated toward zero and a missing volume becomes 0.
    """
    rows = V.vendor_bars(responses).select(
        "fetched_at", "request_id", "ticker", "timestamp", "open", "close",
        V.whole_volume().cast("double").alias("volume"))
    return U.last_values_per_key(rows, ["fetched_at", "request_id"])


def parsed_landing_lines(lines: DataFrame) -> DataFrame:
    """Landing lines parsed once and kept in the shared folder for all later uses."""
    checkpoint_root(lines.sparkSession)
    return L.classified_lines(lines).checkpoint()


def landing_batch(classified: DataFrame) -> DataFrame:
    """Per-key final values of accepted landing files applied in landing order (ties by file_id)."""
    rows = L.accepted_rows(classified)
    return U.last_values_per_key(rows, ["landed_at", "file_id"])


def trade_batch(trades: DataFrame) -> DataFrame:
    """Daily bars rolled up from all trades, as one batch."""
    bars = TR.trade_daily_bars(trades)
    return U.last_values_per_key(bars.select(*BAR_COLUMNS), [])


def ingest_vendor_bars(spark: SparkSession, table_path: str, responses: DataFrame,
                       seed: DataFrame | None = None) -> dict:
    """Upsert every usable landed vendor bar into the bar table at ``table_path``."""
    return U.upsert_bars(spark, table_path, vendor_batch(responses), seed)


def load_landing_files(spark: SparkSession, table_path: str, lines: DataFrame,
                       seed: DataFrame | None = None, quarantine_path: str | None = None) -> dict:
    """Validate landing files, quarantine rejected ones, upsert the accepted ones."""
    report, parsed = {}, parsed_landing_lines(lines)
    if quarantine_path:
        report["quarantined_lines"] = sinks.write_counted(L.bad_lines(parsed), quarantine_path, mode="append")
    report.update(U.upsert_bars(spark, table_path, landing_batch(parsed), seed))
    return report


def ingest_trade_bars(spark: SparkSession, table_path: str, trades: DataFrame,
                      seed: DataFrame | None = None) -> dict:
    """Roll trades up into daily bars and upsert them into the bar table."""
    return U.upsert_bars(spark, table_path, trade_batch(trades), seed)


def append_history(spark: SparkSession, table_path: str, lines: DataFrame,
                   seed: DataFrame | None = None) -> dict:
    """Append parsed rows of accepted landing files as they are: no dedupe, no merge.

    Creates the table, from ``seed`` if given, when it is missing; never overwrites.
    """
    U.create_bar_table(spark, table_path, seed)
    U.recover_interrupted(spark, table_path)  # else its staged months would later replace the appended rows
    rows = L.accepted_rows(parsed_landing_lines(lines)).select(*BAR_COLUMNS)
    appended = rows.withColumn(U.MONTH, F.date_format(utc_date("timestamp"), "yyyy-MM"))
    loaded = sinks.write_counted(appended, table_path, mode="append", partition_by=[U.MONTH])
    table = U.read_bar_table(spark, table_path)
    U.record_coverage(spark, table_path, table.withColumn(U.MONTH, F.date_format(utc_date("timestamp"), "yyyy-MM")))
    return {"rows_loaded": loaded, "total_rows": table.count()}


# --- Jobs over a table folder ---------------------------------------------------


def _run_upsert(spark: SparkSession, tables_dir: str, name: str, run) -> DataFrame:
    run_dir = job_dir(spark, name)
    path = f"{run_dir}/bars"
    sinks.write_report(spark, run(path, read_bar_store(spark, tables_dir)), f"{run_dir}/load_report")
    return U.read_bar_table(spark, path)


def ingest_vendor_bar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bar table after upserting all usable vendor responses."""
    responses = read_responses(spark, tables_dir)
    return _run_upsert(spark, tables_dir, "ingest_vendor_bars",
                       lambda path, seed: ingest_vendor_bars(spark, path, responses, seed))


def load_landing_file_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bar table after loading all accepted landing files."""
    lines = read_table(spark, tables_dir, "landing_lines")
    run_dir = job_dir(spark, "load_landing_files")
    path = f"{run_dir}/bars"
    report = load_landing_files(spark, path, lines, read_bar_store(spark, tables_dir), f"{run_dir}/quarantine")
    sinks.write_report(spark, report, f"{run_dir}/load_report")
    return U.read_bar_table(spark, path)


def ingest_trade_bar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bar table after upserting daily bars rolled up from trades."""
    trades = read_table(spark, tables_dir, "trades", ["trade_id", "ticker", "ts", "price", "size", "received_at"])
    return _run_upsert(spark, tables_dir, "ingest_trade_bars",
                       lambda path, seed: ingest_trade_bars(spark, path, trades, seed))


def append_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bar table with every accepted landing line appended as it is."""
    lines = read_table(spark, tables_dir, "landing_lines")
    return _run_upsert(spark, tables_dir, "append_history_csv",
                       lambda path, seed: append_history(spark, path, lines, seed))


def landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: header conformity, line counts, acceptance; rejected lines quarantined."""
    lines = read_table(spark, tables_dir, "landing_lines")
    parsed = parsed_landing_lines(lines)
    sinks.write_parquet(L.bad_lines(parsed), f"{job_dir(spark, 'landing_file_check')}/quarantine")
    return L.file_check(lines, parsed)


_LANDING_CSV_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("request_id", T.StringType()),
])

_DATED_CSV_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()), T.StructField("request_id", T.StringType()),
])


def land_vendor_csv(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Write one headed landing CSV per usable response with bars; return the rows written.

    The rows are checkpointed once, then written; the returned frame is that
    checkpoint, so it holds exactly the written rows without re-reading
    thousands of small files. ``read_landing_csv`` reads the files back.
    """
    rows = V.landing_rows(responses).checkpoint()
    sinks.write_csv_per_key(rows, path, "request_id")
    return rows


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landing CSV files written by ``land_vendor_csv``, with the response id from the folder name."""
    return sinks.read_csv(spark, path, _LANDING_CSV_SCHEMA).select(
        "request_id", "ticker", "timestamp", "open", "close", "volume")


def export_dated_bars(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Write one headed dated CSV per usable response with bars; return the rows written."""
    rows = V.dated_rows(responses).checkpoint()
    sinks.write_csv_per_key(rows, path, "request_id")
    return rows


def read_dated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Dated CSV files written by ``export_dated_bars``."""
    return sinks.read_csv(spark, path, _DATED_CSV_SCHEMA).select(
        "request_id", "ticker", "date", "open", "close", "volume")


def land_vendor_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing CSV rows of every usable vendor response, as written to per-response files."""
    responses = read_responses(spark, tables_dir)
    out = sinks.next_output(spark, table_home(spark, "outputs", "land_vendor_csv", tables_dir))
    rows = land_vendor_csv(spark, responses, f"{out}/landing")
    sinks.publish(spark, out)
    return rows


def export_dated_bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated CSV rows of every usable vendor response, as written to per-response files."""
    responses = read_responses(spark, tables_dir)
    out = sinks.next_output(spark, table_home(spark, "outputs", "export_dated_bars", tables_dir))
    rows = export_dated_bars(spark, responses, f"{out}/dated")
    sinks.publish(spark, out)
    return rows


# --- The same results in SQL over views named after the tables -------------



def merge_sql(batch_sql: str) -> str:
    """The stored bars after merging a batch of (ticker, dnum, open, close, volume), one row per key."""
    return f"""
WITH batch AS ({batch_sql}),
target AS (SELECT ticker, timestamp, open, close, volume, {utc_day('timestamp')} AS dnum FROM bar_store)
SELECT t.ticker,
  CASE WHEN b.ticker IS NOT NULL THEN {day_to_midnight('t.dnum')} ELSE {as_utc('t.timestamp')} END AS timestamp,
  CASE WHEN b.ticker IS NOT NULL THEN b.open ELSE t.open END AS open,
  CASE WHEN b.ticker IS NOT NULL THEN b.close ELSE t.close END AS close,
  CASE WHEN b.ticker IS NOT NULL THEN b.volume ELSE t.volume END AS volume
FROM target t LEFT JOIN batch b ON t.ticker = b.ticker AND t.dnum = b.dnum
UNION ALL
SELECT b.ticker, {day_to_midnight('b.dnum')} AS timestamp, b.open, b.close, b.volume FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.ticker = b.ticker AND t.dnum = b.dnum)
"""


VENDOR_BATCH_SQL = f"""
SELECT ticker, dnum, open, close, volume FROM (
  SELECT ticker, CAST(floor(ms / 86400000) AS BIGINT) AS dnum, open, close, volume,
    row_number() OVER (PARTITION BY ticker, CAST(floor(ms / 86400000) AS BIGINT)
      ORDER BY fetched_at DESC, request_id DESC, ms DESC, close DESC NULLS LAST, open DESC NULLS LAST,
               volume DESC NULLS LAST) AS rn
  FROM (SELECT request_id, ticker, fetched_at, ms, open, close,
               CAST(coalesce(trunc(volume), 0) AS DOUBLE) AS volume FROM ({VENDOR_BARS_SQL}) v) x
) r WHERE rn = 1
"""

INGEST_VENDOR_BARS_SQL = merge_sql(VENDOR_BATCH_SQL)

# Every non-empty landing line classified and, for data lines, parsed.
LANDING_LINES_PARSED_SQL = r"""
WITH l AS (SELECT file_id, file_name, landed_at, line_no, regexp_replace(line, '\r$', '') AS text FROM landing_lines),
k AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS idx FROM l WHERE text <> ''),
p AS (SELECT *, string_split(text, ',') AS f FROM k),
q AS (
  SELECT *,
    CASE WHEN len(f) = 5 AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)?')
         THEN try_strptime(CASE WHEN length(f[2]) = 10 THEN f[2] || 'T00:00:00'
                                ELSE regexp_replace(f[2], 'Z$', '') END, '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM p),
r AS (
  SELECT *, idx > 1 AS is_data,
    coalesce(len(f) = 5 AND f[1] <> '' AND ts IS NOT NULL
      AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND (f[5] = '' OR regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')), false) AS parses
  FROM q)
SELECT file_id, file_name, landed_at, line_no, text, is_data, parses,
  CASE WHEN is_data AND parses THEN f[1] END AS ticker,
  CASE WHEN is_data AND parses THEN ts END AS timestamp,
  CASE WHEN is_data AND parses THEN CAST(f[3] AS DOUBLE) END AS open,
  CASE WHEN is_data AND parses THEN CAST(f[4] AS DOUBLE) END AS close,
  CASE WHEN is_data AND parses AND f[5] <> '' THEN CAST(f[5] AS DOUBLE) END AS volume
FROM r
"""

LANDING_FILE_CHECK_SQL = f"""
WITH c AS ({LANDING_LINES_PARSED_SQL}),
files AS (SELECT DISTINCT file_id, file_name, landed_at FROM landing_lines),
h AS (SELECT file_id,
        list_transform(string_split(text, ','), lambda x: lower(trim(x))) AS n FROM c WHERE NOT is_data),
hk AS (SELECT file_id, len(n) = 5 AND n[1] = 'ticker' AND n[2] IN ('timestamp', 'date') AND n[3] = 'open'
              AND n[4] = 'close' AND n[5] = 'volume' AS header_ok FROM h),
d AS (SELECT file_id, count(*) FILTER (WHERE is_data) AS data_lines,
             count(*) FILTER (WHERE is_data AND NOT parses) AS bad_lines FROM c GROUP BY file_id)
SELECT files.file_id, files.file_name, {as_utc('files.landed_at')} AS landed_at,
       coalesce(hk.header_ok, false) AS header_ok,
       CAST(coalesce(d.data_lines, 0) AS BIGINT) AS data_lines, CAST(coalesce(d.bad_lines, 0) AS BIGINT) AS bad_lines,
       coalesce(d.bad_lines, 0) = 0 AS accepted
FROM files LEFT JOIN hk USING (file_id) LEFT JOIN d USING (file_id)
"""

# Parsed data lines of accepted files.
LANDING_ACCEPTED_ROWS_SQL = f"""
WITH c AS ({LANDING_LINES_PARSED_SQL})
SELECT * FROM c WHERE is_data
  AND file_id NOT IN (SELECT file_id FROM c WHERE is_data AND NOT parses)
"""

LANDING_BATCH_SQL = f"""
SELECT ticker, dnum, open, close, volume FROM (
  SELECT ticker, CAST(floor(epoch_us(timestamp) / 86400000000) AS BIGINT) AS dnum, open, close, volume,
    row_number() OVER (PARTITION BY ticker, CAST(floor(epoch_us(timestamp) / 86400000000) AS BIGINT)
      ORDER BY landed_at DESC, file_id DESC, timestamp DESC, close DESC NULLS LAST, open DESC NULLS LAST,
               volume DESC NULLS LAST) AS rn
  FROM ({LANDING_ACCEPTED_ROWS_SQL}) a
) r WHERE rn = 1
"""

LOAD_LANDING_FILES_SQL = merge_sql(LANDING_BATCH_SQL)

APPEND_HISTORY_CSV_SQL = f"""
SELECT ticker, {as_utc('timestamp')} AS timestamp, open, close, volume FROM bar_store
UNION ALL
SELECT ticker, timestamp, open, close, volume FROM ({LANDING_ACCEPTED_ROWS_SQL}) a
"""

TRADE_BATCH_SQL = f"""
SELECT ticker, CAST(floor(epoch_us(timestamp) / 86400000000) AS BIGINT) AS dnum, open, close, volume
FROM ({TRADE_DAILY_BARS_SQL}) t
"""

INGEST_TRADE_BARS_SQL = merge_sql(TRADE_BATCH_SQL)

LAND_VENDOR_CSV_SQL = f"""
SELECT request_id, ticker, make_timestamp(ms * 1000) AS timestamp, open, close,
       CAST(coalesce(trunc(volume), 0) AS BIGINT) AS volume
FROM ({VENDOR_BARS_SQL}) v
"""

EXPORT_DATED_BARS_SQL = f"""
SELECT request_id, ticker, DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS date, open, close, volume
FROM ({VENDOR_BARS_SQL}) v
"""


# --- The daily ingest: plan, roll up only the planned days, upsert ------------


def planned_trades(trades: DataFrame, plan: DataFrame) -> DataFrame:
    """Trades of planned tickers inside each ticker's planned day range.

    The plan holds one row per watchlist ticker: it is broadcast after its
    size is checked (or joined with salting beyond the bound), and the range
    test on the trade time runs before the trades are shuffled. Daily and
    backfill tickers are read separately, each between the first and last day
    that any of them needs, so that one backfill does not make the daily
    tickers scan its whole range.
    """
    planned = plan.where(F.col("range_start").isNotNull())
    spans = planned.groupBy("mode").agg(F.min("range_start").alias("first_day"),
                                       F.max("range_end").alias("last_day")).collect()
    found = trades.where(F.lit(False))
    for span in spans:
        ranges = planned.where(F.col("mode") == span.mode).select(
            "ticker",
            utc_midnight("range_start").alias("_from"),
            utc_midnight(F.date_add("range_end", 1)).alias("_to"))
        scanned = trades.where((F.col("ts") >= utc_midnight(F.lit(span.first_day)))
                               & (F.col("ts") < utc_midnight(F.date_add(F.lit(span.last_day), 1))))
        found = found.unionByName(join_small(scanned, ranges, ["ticker"])
                                  .where((F.col("ts") >= F.col("_from")) & (F.col("ts") < F.col("_to")))
                                  .drop("_from", "_to"))
    return found


def daily_ingest(spark: SparkSession, table_path: str, watchlist: DataFrame, trades: DataFrame,
                 as_of=None, seed: DataFrame | None = None) -> dict:
    """Plan the days each active watchlist ticker needs, roll those days up from trades, upsert them.

    Tickers without stored bars are backfilled over their configured range;
    covered tickers load yesterday if it is missing. Returns the plan size and
    the upsert's audit (rows loaded, total rows).
    """
    checkpoint_root(spark)
    U.create_bar_table(spark, table_path, seed)
    plan = ingest_plan(watchlist, U.stored_days(spark, table_path), as_of).checkpoint()
    report = U.upsert_bars(spark, table_path, trade_batch(planned_trades(trades, plan)))
    report["planned_tickers"] = plan.where(F.col("range_start").isNotNull()).count()
    return report


def daily_ingest_table(spark: SparkSession, tables_dir: str, as_of="2025-01-01") -> DataFrame:
    """The stored bar table after one planned daily ingest from trades as of ``as_of``."""
    run_dir = job_dir(spark, "daily_ingest")
    path = f"{run_dir}/bars"
    trades = read_table(spark, tables_dir, "trades", ["trade_id", "ticker", "ts", "price", "size", "received_at"])
    watchlist = read_table(spark, tables_dir, "watchlist")
    report = daily_ingest(spark, path, watchlist, trades, as_of, read_bar_store(spark, tables_dir))
    sinks.write_report(spark, report, f"{run_dir}/load_report")
    return U.read_bar_table(spark, path)


# --- Trades that arrive late ----------------------------------------------------


def refresh_late_bars(spark: SparkSession, table_path: str, trades: DataFrame, since: dt.datetime | None = None,
                      seed: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Bring the trades that arrived since the last run into the bar table, however old their days are.

    ``since`` is the arrival time up to which trades are in the table already. Without it, a run goes on from where the last
    one ended, which the table's folder records once its bars are stored; so a run that stopped is simply repeated. Only
    days with new trades are rolled up, each from all of its trades. Returns their bars with the number of new trades, and the audit counts.
    """
    checkpoint_root(spark)
    U.create_bar_table(spark, table_path, seed)
    marks = f"{table_path}/_arrivals"
    last = sinks.current_output(spark, marks)
    if since is None:
        since = spark.read.parquet(f"{last}/mark").first()[0] if last else dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
    # Read before the trades themselves: what arrives in between is left for the next run.
    end = trades.where(F.col("received_at") >= F.lit(since)).agg(F.coalesce(F.max("received_at"), F.lit(since)).alias("received_at")).checkpoint()
    bars = TR.bars_with_new_trades(trades, since).checkpoint()
    report = U.upsert_bars(spark, table_path, U.last_values_per_key(bars.select(*BAR_COLUMNS), []))
    mark = sinks.next_output(spark, marks)
    end.write.parquet(f"{mark}/mark")
    sinks.publish(spark, mark)
    return bars, report


def refreshed_bar_table(spark: SparkSession, tables_dir: str, since: str = "2024-12-01T00:00:00+00:00") -> DataFrame:
    """The daily bars that changed because of trades received at or after ``since``, as merged into the stored bars."""
    run_dir = job_dir(spark, "refresh_late_bars")
    trades = read_table(spark, tables_dir, "trades", ["trade_id", "ticker", "ts", "price", "size", "received_at"])
    bars, report = refresh_late_bars(spark, f"{run_dir}/bars", trades, dt.datetime.fromisoformat(since), read_bar_store(spark, tables_dir))
    sinks.write_report(spark, report, f"{run_dir}/load_report")
    return bars


REFRESH_LATE_BARS_SQL = f"""
WITH first AS (
  SELECT ticker, {utc_day('ts')} AS dnum, price, received_at,
         row_number() OVER (PARTITION BY trade_id ORDER BY received_at) AS delivery FROM trades),
new AS (
  SELECT ticker, dnum, count(*) AS new_trades FROM first
  WHERE delivery = 1 AND price IS NOT NULL AND epoch_us(received_at) >= epoch_us(TIMESTAMP '2024-12-01')
  GROUP BY ticker, dnum)
SELECT b.*, n.new_trades FROM ({TRADE_DAILY_BARS_SQL}) b JOIN new n ON b.ticker = n.ticker AND {utc_day('b.timestamp')} = n.dnum
"""


# --- Filling gaps from every source -------------------------------------------


def fill_bar_gaps(spark: SparkSession, table_path: str, watchlist: DataFrame, responses: DataFrame,
                  lines: DataFrame, trades: DataFrame, seed: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Add to the bar table the days that active tickers lack, from vendor bars, landing files or trades.

    Stored rows stay as they are. Returns the added bars with their source, and how many each source gave.
    """
    checkpoint_root(spark)
    U.create_bar_table(spark, table_path, seed)
    U.recover_interrupted(spark, table_path)
    rows = L.accepted_rows(parsed_landing_lines(lines)).withColumn("ticker", normalized_ticker())
    landed = U.last_values_per_key(rows, ["landed_at", "file_id"])
    stored, vendor = U.stored_days(spark, table_path), V.latest_vendor_bars(responses).checkpoint()
    lacking = lacking_days(stored, watchlist, vendor).checkpoint()
    trade_bars = TR.trade_daily_bars(TR.trades_of_days(trades, lacking)).withColumn("day", utc_date("timestamp"))
    fills = gap_fills(stored, watchlist, vendor, landed, trade_bars).checkpoint()
    report = {"vendor": 0, "landing": 0, "trades": 0} | {r[0]: r[1] for r in fills.groupBy("source").count().collect()}
    report |= U.upsert_bars(spark, table_path, fills.drop("source"))
    return fills.select("ticker", utc_midnight("day").alias("timestamp"), "open", "close", "volume", "source"), report


def filled_gap_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars that were missing from the stored table and have been added, with their source."""
    run_dir = job_dir(spark, "fill_bar_gaps")
    trades = read_table(spark, tables_dir, "trades", ["trade_id", "ticker", "ts", "price", "size", "received_at"])
    fills, report = fill_bar_gaps(spark, f"{run_dir}/bars", read_table(spark, tables_dir, "watchlist"),
                                  read_responses(spark, tables_dir), read_table(spark, tables_dir, "landing_lines"),
                                  trades, read_bar_store(spark, tables_dir))
    sinks.write_report(spark, report, f"{run_dir}/load_report")
    return fills


FILL_BAR_GAPS_SQL = f"""
WITH active AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM watchlist WHERE active),
v AS ({VENDOR_LATEST_BARS_SQL}),
landed AS (
  SELECT upper(trim(ticker)) AS ticker, CAST(floor(epoch_us(timestamp) / 86400000000) AS BIGINT) AS dnum,
         open, close, volume,
    row_number() OVER (PARTITION BY upper(trim(ticker)), CAST(floor(epoch_us(timestamp) / 86400000000) AS BIGINT)
      ORDER BY landed_at DESC, file_id DESC, timestamp DESC, close DESC NULLS LAST, open DESC NULLS LAST,
               volume DESC NULLS LAST) AS rn
  FROM ({LANDING_ACCEPTED_ROWS_SQL}) a),
found AS (
  SELECT 1 AS rank, 'vendor' AS source, ticker, CAST(floor(epoch_us(timestamp) / 86400000000) AS BIGINT) AS dnum,
         open, close, CAST(coalesce(trunc(volume), 0) AS DOUBLE) AS volume
  FROM v WHERE open IS NOT NULL AND close IS NOT NULL
  UNION ALL SELECT 2, 'landing', ticker, dnum, open, close, volume FROM landed WHERE rn = 1
  UNION ALL SELECT 3, 'trades', ticker, dnum, open, close, volume FROM ({TRADE_BATCH_SQL}) t
  WHERE dnum IN (SELECT CAST(floor(epoch_us(timestamp) / 86400000000) AS BIGINT) FROM v)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, dnum ORDER BY rank) AS rn FROM found
  WHERE ticker IN (SELECT ticker FROM active WHERE ticker IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM bar_store s WHERE s.ticker = found.ticker AND {utc_day('s.timestamp')} = found.dnum))
SELECT ticker, {day_to_midnight('dnum')} AS timestamp, open, close, volume, source FROM ranked WHERE rn = 1
"""


# --- Rebuilding the table from everything that landed ---------------------------


def landed_bars(responses: DataFrame, classified: DataFrame) -> DataFrame:
    """One bar per ticker and ``day`` from all usable responses and accepted files, with the batch that it comes from.

    The latest batch that holds a day gives its bar, nulls included; at the same time a response comes before a file, then the
    greatest identifier. Tickers are trimmed and upper-cased."""
    vendor = V.vendor_bars(responses).select(
        normalized_ticker().alias("ticker"), "timestamp", "open", "close", V.whole_volume().cast("double").alias("volume"),
        F.col("fetched_at").alias("loaded_at"), F.lit("vendor").alias("source"), F.lit(None).cast("long").alias("file"), F.col("request_id").alias("batch"))
    landing = L.accepted_rows(classified).select(
        normalized_ticker().alias("ticker"), "timestamp", "open", "close", "volume",
        F.col("landed_at").alias("loaded_at"), F.lit("landing").alias("source"), F.col("file_id").alias("file"), F.col("file_id").cast("string").alias("batch"))
    # "vendor" is the greater of the two sources, and files compare as numbers.
    best = F.max(F.struct("loaded_at", "source", "file", "batch", "timestamp", "close", "open", "volume")).alias("b")
    return (vendor.unionByName(landing).groupBy("ticker", utc_date("timestamp").alias("day")).agg(best)
            .select("ticker", "day", "b.open", "b.close", "b.volume", "b.source", "b.batch", "b.loaded_at"))


def rebuild_bar_table(spark: SparkSession, table_path: str, responses: DataFrame, classified: DataFrame, stored: DataFrame) -> tuple[DataFrame, dict]:
    """Restore a bar table at ``table_path`` from everything that landed, and compare it with the canonical ``stored`` bars.

    Returns each day of either table with its rebuilt values, their origin and a ``status``: same, different, absent (from the stored
    table) or unbacked (nothing landed has it); and the audit counts."""
    checkpoint_root(spark)
    landed = landed_bars(responses, classified).checkpoint()
    report = U.upsert_bars(spark, table_path, landed.select("ticker", "day", "open", "close", "volume"))
    kept = stored.select("ticker", utc_date("timestamp").alias("day"), F.struct("open", "close").alias("kept"))
    rebuilt = landed.withColumn("found", F.struct(nan_to_null("open").alias("open"), nan_to_null("close").alias("close")))
    status = (F.when(F.col("found").isNull(), "unbacked").when(F.col("kept").isNull(), "absent")
              .when(F.col("found.open").eqNullSafe(F.col("kept.open")) & F.col("found.close").eqNullSafe(F.col("kept.close")), "same").otherwise("different"))
    return rebuilt.join(kept, ["ticker", "day"], "full").select(
        "ticker", utc_midnight("day").alias("timestamp"), "open", "close", "volume", "source", "batch", "loaded_at", status.alias("status")), report


def rebuilt_bar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the stored bars could be restored from what landed, day by day."""
    run_dir = job_dir(spark, "rebuild_bar_table")
    lines = read_table(spark, tables_dir, "landing_lines")
    parsed = parsed_landing_lines(lines)
    compared, report = rebuild_bar_table(spark, f"{run_dir}/bars", read_responses(spark, tables_dir), parsed, canonical_bars(read_bar_store(spark, tables_dir)))
    sinks.write_report(spark, report, f"{run_dir}/load_report")
    sinks.write_parquet(L.file_check(lines, parsed).where("not accepted"), f"{run_dir}/rejected_files")
    return compared


REBUILD_BAR_TABLE_SQL = f"""
WITH landed AS (
  SELECT upper(trim(ticker)) AS ticker, CAST(floor(ms / 86400000) AS BIGINT) AS dnum, ms * 1000 AS instant, open, close,
         CAST(coalesce(trunc(volume), 0) AS DOUBLE) AS volume, fetched_at AS loaded_at, 'vendor' AS source, NULL AS file_id, request_id AS batch
  FROM ({VENDOR_BARS_SQL}) v
  UNION ALL
  SELECT upper(trim(ticker)), CAST(floor(epoch_us(timestamp) / 86400000000) AS BIGINT), epoch_us(timestamp), open, close, volume,
         landed_at, 'landing', file_id, CAST(file_id AS VARCHAR)
  FROM ({LANDING_ACCEPTED_ROWS_SQL}) a),
rebuilt AS (
  SELECT * FROM landed QUALIFY row_number() OVER (PARTITION BY ticker, dnum ORDER BY loaded_at DESC, source DESC, file_id DESC, batch DESC,
    instant DESC, close DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) = 1),
kept AS (SELECT ticker, {utc_day('timestamp')} AS dnum, open, close FROM ({CANONICAL_BARS_SQL}) c)
SELECT coalesce(r.ticker, k.ticker) AS ticker, {day_to_midnight('coalesce(r.dnum, k.dnum)')} AS timestamp,
  r.open, r.close, r.volume, r.source, r.batch, {as_utc('r.loaded_at')} AS loaded_at,
  CASE WHEN r.ticker IS NULL THEN 'unbacked' WHEN k.ticker IS NULL THEN 'absent'
       WHEN r.open IS NOT DISTINCT FROM k.open AND r.close IS NOT DISTINCT FROM k.close THEN 'same' ELSE 'different' END AS status
FROM rebuilt r FULL JOIN kept k ON r.ticker = k.ticker AND r.dnum = k.dnum
"""


# --- Files of unknown column types --------------------------------------------


def _table_folder(header: str) -> str:
    return hashlib.sha1(header.encode()).hexdigest()[:16]


def untyped_table(spark: SparkSession, home: str, header: str) -> DataFrame | None:
    """The rows that complete loads below ``home`` have put into the table of one header, up to the last that replaced it; None if there are none."""
    parts = []
    for name in reversed(storage.children(spark, f"{home}/loads")):
        load = f"{home}/loads/{name}"
        if sinks.is_published(spark, load) and storage.exists(spark, f"{load}/{_table_folder(header)}"):
            parts.append(f"{load}/{_table_folder(header)}")
            if storage.exists(spark, f"{load}/_REPLACES"):
                break
    return spark.read.parquet(*parts) if parts else None


def load_untyped_files(spark: SparkSession, home: str, lines: DataFrame, mode: str = "append") -> tuple[DataFrame, DataFrame]:
    """Load headed CSV files into one typed table per header below ``home``, appending or overwriting.

    All tables of a load are written to its own folder first and become current together, so a load that stops leaves no
    rows behind and can be repeated. Returns the columns of each table and, per table, the rows loaded and total rows; ``untyped_table`` reads
    a table, and rejected files are listed in the load's folder. Appending to a table whose columns have other types raises before anything is written.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, got {mode!r}")
    checkpoint_root(spark)
    split = untyped.split_files(lines).checkpoint()
    accepted = untyped.accepted_lines(split)
    columns = untyped.column_types(accepted).checkpoint()
    tables = {}
    for row in columns.groupBy("header").agg(F.sort_array(F.collect_list(F.struct("position", "type"))).alias("types")).collect():
        tables[row.header] = untyped.typed_rows(accepted, row.header, [t.type for t in row.types])
        stored = untyped_table(spark, home, row.header) if mode == "append" else None
        if stored is not None and stored.dtypes != tables[row.header].dtypes:
            raise ValueError(f"the stored columns of {row.header!r} have other types; load into a new folder or overwrite")
    load = sinks.next_output(spark, f"{home}/loads")
    sinks.write_parquet(untyped.rejected_files(split), f"{load}/rejected")
    written = {header: sinks.write_parquet(rows, f"{load}/{_table_folder(header)}").count() for header, rows in tables.items()}
    if mode == "overwrite":
        storage.touch(spark, f"{load}/_REPLACES")
    sinks.publish(spark, load)
    report = [(header, n, untyped_table(spark, home, header).count()) for header, n in written.items()]
    return columns, spark.createDataFrame(report, "header string, rows_loaded long, total_rows long")


def untyped_file_columns(spark: SparkSession, tables_dir: str, mode: str = "append") -> DataFrame:
    """The columns found in the landing files, read as CSV of unknown types and loaded into typed tables."""
    home = job_dir(spark, "load_untyped_csv")
    columns, report = load_untyped_files(spark, home, read_table(spark, tables_dir, "landing_lines"), mode)
    report.write.parquet(f"{home}/load_report")
    return columns
