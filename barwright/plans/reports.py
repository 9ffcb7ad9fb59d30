"""Reports over the stored tables: coverage, data quality, trades, vendor payloads, statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import coverage as C
from barwright.operators import features as FT
from barwright.operators import stats as S
from barwright.operators import trades as TR
from barwright.operators import vendor as V
from barwright.operators.peers import ticker_peers
from barwright.plans.bars import BAR_INDICATORS_SQL, CANONICAL_BARS_SQL, NEXT_DAY_FEATURES_SQL, load_canonical
from barwright.plans.sqlparts import as_utc, day_to_date, day_to_midnight, utc_date, utc_day
from barwright.session import checkpoint_root, job_dir
from barwright.sources.sinks import write_parquet
from barwright.sources.tables import read_bar_store, read_responses, read_table

# --- coverage -----------------------------------------------------------------


def existing_date_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct UTC dates stored per ticker."""
    return C.existing_dates(read_bar_store(spark, tables_dir))


def missing_date_table(spark: SparkSession, tables_dir: str,
                       start: dt.date | str = "2024-01-01", end: dt.date | str = "2024-12-31") -> DataFrame:
    """Calendar days in a range without a stored bar, per watchlist ticker."""
    watchlist = read_table(spark, tables_dir, "watchlist", ["ticker"])
    return C.missing_dates(watchlist, read_bar_store(spark, tables_dir), start, end)


def ingest_plan_table(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The day range each active watchlist ticker should load."""
    watchlist = read_table(spark, tables_dir, "watchlist")
    return C.ingest_plan(watchlist, read_bar_store(spark, tables_dir), as_of)


def gap_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing days, missing weekdays and the longest hole within each ticker's span."""
    return C.gap_summary(load_canonical(spark, tables_dir))


def watchlist_check_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configuration problems of each watchlist row."""
    return C.watchlist_check(read_table(spark, tables_dir, "watchlist"), read_bar_store(spark, tables_dir))


def bar_quality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality profile of the stored bars per ticker."""
    return C.bar_quality_report(read_bar_store(spark, tables_dir))


def trade_backlog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist ticker-days with priced trades but no stored bar."""
    trades = read_table(spark, tables_dir, "trades", ["trade_id", "ticker", "ts", "price"])
    watchlist = read_table(spark, tables_dir, "watchlist", ["ticker"])
    return C.trade_days_without_bars(trades, read_bar_store(spark, tables_dir), watchlist)


# --- trades -------------------------------------------------------------------


def trade_daily_bar_table(spark: SparkSession, tables_dir: str,
                          start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Daily bars rolled up from the trade feed."""
    trades = read_table(spark, tables_dir, "trades", ["trade_id", "ticker", "ts", "price", "size", "received_at"])
    return TR.trade_daily_bars(trades, start, end)


def deduplicated_trade_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade from its first delivery; written as the deduplicated trade table."""
    path = f"{job_dir(spark, 'dedupe_trades')}/trades"
    return write_parquet(TR.dedupe_trades(read_table(spark, tables_dir, "trades")), path)


def late_trade_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker-days with trades first received after the day closed."""
    trades = read_table(spark, tables_dir, "trades", ["trade_id", "ticker", "ts", "received_at"])
    return TR.late_trade_report(trades)


# --- vendor payloads ------------------------------------------------------------


def vendor_response_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of every vendor response."""
    return V.response_check(read_responses(spark, tables_dir))


def vendor_revision_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct value set a (ticker, day) received, where there are several."""
    return V.bar_revisions(read_responses(spark, tables_dir))


def vendor_latest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor's current bar per ticker and UTC day."""
    return V.latest_vendor_bars(read_responses(spark, tables_dir))


def trade_vendor_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and volume differences between trade-built bars and the vendor's latest bars."""
    checkpoint_root(spark)
    vendor = vendor_latest_table(spark, tables_dir).checkpoint()
    trades = read_table(spark, tables_dir, "trades", ["trade_id", "ticker", "ts", "price", "size", "received_at"])
    return V.reconcile_with_trades(TR.trade_daily_bars(TR.trades_of_days(trades, vendor.withColumnRenamed("date", "day"))), vendor)


# --- statistics -----------------------------------------------------------------


def _indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.indicators(load_canonical(spark, tables_dir))


def win_rate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up days, other days and win rate over all canonical bars."""
    return S.win_rate(load_canonical(spark, tables_dir))


def win_rate_by_ticker_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up days, other days and win rate per ticker."""
    return S.win_rate(load_canonical(spark, tables_dir), by=["ticker"])


def return_by_day_of_month_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily return by day of month."""
    return S.return_by_day_of_month(_indicators(spark, tables_dir))


def daily_breadth_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advancers, decliners and mean return per day."""
    return S.daily_breadth(_indicators(spark, tables_dir))


def ticker_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, bars, return statistics and win rate per ticker."""
    return S.ticker_summary(_indicators(spark, tables_dir))


def ticker_peer_table(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each ticker, the others whose daily returns follow its own most closely."""
    return ticker_peers(_indicators(spark, tables_dir), k)


def return_quantile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5%, 50% and 95% return quantiles per ticker."""
    return S.return_quantiles(_indicators(spark, tables_dir))


def daily_median_return_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate cross-sectional median return per day."""
    return S.daily_median_return(_indicators(spark, tables_dir))


def split_check_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close moves in the canonical bars that match a split or reverse split ratio."""
    return C.split_like_jumps(load_canonical(spark, tables_dir))


def feature_drift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly profile of the ten next-day features and their drift from the all-period mean."""
    features = FT.next_day_features(load_canonical(spark, tables_dir))
    return S.feature_drift_by_month(features, FT.NEXT_DAY_FEATURES)


# --- The same results in SQL over views named after the tables -------------

EXISTING_DATES_SQL = f"SELECT DISTINCT ticker, {utc_date('timestamp')} AS date FROM bar_store"

MISSING_DATES_SQL = f"""
WITH t AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM watchlist),
d AS (SELECT CAST(g AS DATE) AS date FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) s(g))
SELECT t.ticker, d.date FROM t, d
WHERE NOT EXISTS (SELECT 1 FROM bar_store b WHERE b.ticker = t.ticker AND {utc_date('b.timestamp')} = d.date)
"""

INGEST_PLAN_SQL = f"""
WITH p AS (
  SELECT upper(trim(w.ticker)) AS ticker, w.backfill_days AS n, w.start_date AS sd, w.end_date AS ed,
         current_date - 1 AS y, current_date AS today,
         EXISTS (SELECT 1 FROM bar_store b WHERE b.ticker = upper(trim(w.ticker))) AS covered,
         EXISTS (SELECT 1 FROM bar_store b WHERE b.ticker = upper(trim(w.ticker))
                 AND {utc_date('b.timestamp')} = current_date - 1) AS has_y
  FROM watchlist w WHERE w.active
), r AS (
  SELECT ticker, CASE WHEN covered THEN 'daily' ELSE 'backfill' END AS mode,
    CASE WHEN covered THEN (CASE WHEN NOT has_y THEN y END)
         WHEN sd IS NOT NULL AND ed IS NOT NULL THEN sd
         WHEN n > 0 THEN y - (n - 1)
         WHEN n = 0 THEN y
         WHEN n IS NULL THEN today - 365 END AS s,
    CASE WHEN covered THEN (CASE WHEN NOT has_y THEN y END)
         WHEN sd IS NOT NULL AND ed IS NOT NULL THEN ed
         WHEN n >= 0 OR n IS NULL THEN y END AS e
  FROM p
)
SELECT ticker, mode,
       CAST(CASE WHEN s <= e THEN s END AS DATE) AS range_start,
       CAST(CASE WHEN s <= e THEN e END AS DATE) AS range_end
FROM r
"""

GAP_SUMMARY_SQL = f"""
WITH c AS ({CANONICAL_BARS_SQL}),
d AS (SELECT ticker, CAST(timestamp AS DATE) AS date FROM c),
span AS (SELECT ticker, min(date) AS f, max(date) AS l, count(*) AS bar_days FROM d GROUP BY ticker),
cal AS (SELECT s.ticker, CAST(g AS DATE) AS date FROM span s, generate_series(s.f, s.l, INTERVAL 1 DAY) t(g)),
miss AS (SELECT cal.* FROM cal LEFT JOIN d USING (ticker, date) WHERE d.ticker IS NULL),
runs AS (SELECT ticker, date, date - CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS grp FROM miss),
longest AS (SELECT ticker, max(n) AS longest FROM (SELECT ticker, grp, count(*) AS n FROM runs GROUP BY ticker, grp) GROUP BY ticker)
SELECT s.ticker, CAST(s.l - s.f + 1 AS BIGINT) AS span_days, CAST(s.bar_days AS BIGINT) AS bar_days,
       CAST(s.l - s.f + 1 - s.bar_days AS BIGINT) AS missing_days,
       CAST((SELECT count(*) FROM miss m WHERE m.ticker = s.ticker AND isodow(m.date) <= 5) AS BIGINT) AS missing_weekdays,
       CAST(coalesce(lg.longest, 0) AS BIGINT) AS longest_gap_days
FROM span s LEFT JOIN longest lg USING (ticker)
"""

WATCHLIST_CHECK_SQL = """
SELECT w.ticker, upper(trim(w.ticker)) AS normalized, upper(trim(w.ticker)) <> w.ticker AS respelled,
       CASE WHEN w.start_date IS NOT NULL AND w.end_date IS NOT NULL AND w.start_date > w.end_date THEN 'reversed'
            WHEN (w.start_date IS NULL) <> (w.end_date IS NULL) THEN 'one_sided' END AS range_issue,
       w.active IS NULL AS active_unset,
       CAST((SELECT count(*) FROM bar_store b WHERE b.ticker = upper(trim(w.ticker))) AS BIGINT) AS stored_rows
FROM watchlist w
"""

BAR_QUALITY_REPORT_SQL = f"""
WITH d AS (
  SELECT ticker, {utc_day('timestamp')} AS day, count(*) AS n,
    sum(CASE WHEN epoch_us(timestamp) % 86400000000 <> 0 THEN 1 ELSE 0 END) AS off_midnight,
    sum(CASE WHEN open IS NULL OR isnan(open) THEN 1 ELSE 0 END) AS null_open,
    sum(CASE WHEN close IS NULL OR isnan(close) THEN 1 ELSE 0 END) AS null_close,
    sum(CASE WHEN volume IS NULL OR isnan(volume) THEN 1 ELSE 0 END) AS null_volume,
    sum(CASE WHEN isnan(close) THEN 1 ELSE 0 END) AS nan_close
  FROM bar_store GROUP BY 1, 2)
SELECT ticker, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS days,
  CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeated_days,
  CAST(sum(off_midnight) AS BIGINT) AS off_midnight, CAST(sum(null_open) AS BIGINT) AS null_open,
  CAST(sum(null_close) AS BIGINT) AS null_close, CAST(sum(null_volume) AS BIGINT) AS null_volume,
  CAST(sum(nan_close) AS BIGINT) AS nan_close,
  {day_to_date('min(day)')} AS first_date, {day_to_date('max(day)')} AS last_date
FROM d GROUP BY ticker
"""

TICKER_COVERAGE_VS_TRADES_SQL = f"""
WITH w AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM watchlist),
t AS (SELECT ticker, {utc_date('ts')} AS date, count(DISTINCT trade_id) AS trades
      FROM trades WHERE ticker IN (SELECT ticker FROM w) GROUP BY 1, 2 HAVING count(price) > 0)
SELECT t.ticker, t.date, CAST(t.trades AS BIGINT) AS trades FROM t
WHERE NOT EXISTS (SELECT 1 FROM bar_store b WHERE b.ticker = t.ticker AND {utc_date('b.timestamp')} = t.date)
"""

# A trade is its earliest delivery.
FIRST_DELIVERIES_SQL = """
SELECT trade_id, ticker, ts, price, size, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at) AS rn FROM trades) d
WHERE rn = 1
"""

TRADE_DAILY_BARS_SQL = f"""
WITH t AS (SELECT * FROM ({FIRST_DELIVERIES_SQL}) f WHERE price IS NOT NULL),
r AS (
  SELECT *, {utc_day('ts')} AS day,
    row_number() OVER (PARTITION BY ticker, {utc_day('ts')} ORDER BY ts, trade_id) AS rf,
    row_number() OVER (PARTITION BY ticker, {utc_day('ts')} ORDER BY ts DESC, trade_id DESC) AS rl
  FROM t)
SELECT ticker, {day_to_midnight('day')} AS timestamp,
  max(CASE WHEN rf = 1 THEN price END) AS open, max(CASE WHEN rl = 1 THEN price END) AS close,
  CAST(sum(coalesce(size, 0)) AS DOUBLE) AS volume, CAST(count(*) AS BIGINT) AS trades
FROM r GROUP BY ticker, day
"""

DEDUPE_TRADES_SQL = f"""
SELECT trade_id, ticker, {as_utc('ts')} AS ts, price, size, venue, conditions, {as_utc('received_at')} AS received_at,
       CAST(deliveries AS BIGINT) AS deliveries
FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at) AS rn,
             count(*) OVER (PARTITION BY trade_id) AS deliveries FROM trades) x
WHERE rn = 1
"""

LATE_TRADE_REPORT_SQL = f"""
WITH t AS (SELECT trade_id, ticker, ts, received_at AS rec FROM ({FIRST_DELIVERIES_SQL}) f),
d AS (SELECT *, {utc_day('ts')} AS day,
        epoch_us(rec) >= ({utc_day('ts')} + 1) * 86400000000 AS late,
        (epoch_us(rec) - epoch_us(ts)) / 1000000.0 AS delay FROM t)
SELECT ticker, {day_to_date('day')} AS date, CAST(count(*) AS BIGINT) AS trades,
       CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late_trades,
       CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM d GROUP BY ticker, day HAVING sum(CASE WHEN late THEN 1 ELSE 0 END) > 0
"""

# Bars of usable vendor responses, one row per payload element.
VENDOR_BARS_SQL = """
SELECT r.request_id, r.ticker, r.fetched_at, r.range_from, r.range_to,
       struct_extract(u.bar, 'timestamp') AS ms, struct_extract(u.bar, 'open') AS open,
       struct_extract(u.bar, 'high') AS high, struct_extract(u.bar, 'low') AS low,
       struct_extract(u.bar, 'close') AS close, struct_extract(u.bar, 'volume') AS volume
FROM agg_responses r, unnest(r.results) AS u(bar)
WHERE r.status IN ('OK', 'DELAYED') AND r.results IS NOT NULL
"""

VENDOR_RESPONSE_CHECK_SQL = """
WITH e AS (
  SELECT r.request_id, struct_extract(u.bar, 'timestamp') AS ms, struct_extract(u.bar, 'volume') AS volume,
         r.range_from, r.range_to
  FROM agg_responses r, unnest(r.results) AS u(bar)),
a AS (
  SELECT request_id, count(*) AS bars, count(DISTINCT ms) AS dts,
    sum(CASE WHEN (DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER)) < range_from
              OR (DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER)) > range_to THEN 1 ELSE 0 END) AS oor,
    sum(CASE WHEN volume IS NULL THEN 1 ELSE 0 END) AS nv
  FROM e GROUP BY request_id)
SELECT r.request_id, r.ticker, r.status, CAST(coalesce(a.bars, 0) AS BIGINT) AS bars,
  (r.results_count IS NOT NULL AND r.results_count <> coalesce(a.bars, 0)) AS count_mismatch,
  CAST(coalesce(a.oor, 0) AS BIGINT) AS out_of_range,
  CAST(coalesce(a.bars, 0) - coalesce(a.dts, 0) AS BIGINT) AS repeated_bars,
  CAST(coalesce(a.nv, 0) AS BIGINT) AS null_volume
FROM agg_responses r LEFT JOIN a USING (request_id)
"""

VENDOR_BAR_REVISIONS_SQL = f"""
WITH b AS ({VENDOR_BARS_SQL}),
v AS (
  SELECT ticker, DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS date, open, close, volume,
         min(fetched_at) AS f, count(DISTINCT request_id) AS responses
  FROM b GROUP BY ALL),
k AS (SELECT *, count(*) OVER (PARTITION BY ticker, date) AS nv FROM v)
SELECT ticker, date,
  CAST(row_number() OVER (PARTITION BY ticker, date
       ORDER BY f, close ASC NULLS FIRST, open ASC NULLS FIRST, volume ASC NULLS FIRST) AS INTEGER) AS version,
  open, close, volume, {as_utc('f')} AS first_fetched_at, CAST(responses AS BIGINT) AS responses
FROM k WHERE nv >= 2
"""

VENDOR_LATEST_BARS_SQL = f"""
WITH b AS ({VENDOR_BARS_SQL}),
r AS (SELECT *, DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS date,
        row_number() OVER (PARTITION BY ticker, DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER)
          ORDER BY fetched_at DESC, request_id DESC, close DESC NULLS LAST, open DESC NULLS LAST,
                   volume DESC NULLS LAST, ms DESC, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
      FROM b)
SELECT ticker, date, make_timestamp(ms * 1000) AS timestamp, open, high, low, close, volume,
       {as_utc('fetched_at')} AS fetched_at
FROM r WHERE rn = 1
"""

RECONCILE_TRADE_BARS_SQL = f"""
WITH t AS ({TRADE_DAILY_BARS_SQL}), v AS ({VENDOR_LATEST_BARS_SQL})
SELECT t.ticker, CAST(t.timestamp AS DATE) AS date, t.open AS trade_open, t.close AS trade_close,
       v.open AS vendor_open, v.close AS vendor_close,
       CASE WHEN v.close = 0 THEN NULL ELSE 100 * (t.close - v.close) / v.close END AS close_diff_pct,
       CASE WHEN v.volume = 0 THEN NULL ELSE t.volume / v.volume END AS volume_ratio
FROM t JOIN v ON t.ticker = v.ticker AND CAST(t.timestamp AS DATE) = v.date
"""

WIN_RATE_SQL = f"""
SELECT CAST(coalesce(sum(CASE WHEN close > open THEN 1 ELSE 0 END), 0) AS BIGINT) AS up_days,
       CAST(count(*) - coalesce(sum(CASE WHEN close > open THEN 1 ELSE 0 END), 0) AS BIGINT) AS other_days,
       CASE WHEN count(*) > 0 THEN 100.0 * sum(CASE WHEN close > open THEN 1 ELSE 0 END) / count(*) END AS win_rate_pct
FROM ({CANONICAL_BARS_SQL}) c
"""

WIN_RATE_BY_TICKER_SQL = f"""
SELECT ticker, CAST(sum(CASE WHEN close > open THEN 1 ELSE 0 END) AS BIGINT) AS up_days,
       CAST(count(*) - sum(CASE WHEN close > open THEN 1 ELSE 0 END) AS BIGINT) AS other_days,
       100.0 * sum(CASE WHEN close > open THEN 1 ELSE 0 END) / count(*) AS win_rate_pct
FROM ({CANONICAL_BARS_SQL}) c GROUP BY ticker
"""

RETURN_BY_DAY_OF_MONTH_SQL = f"""
SELECT day_of_month, CAST(count(*) AS BIGINT) AS bars, avg(return) AS mean_return
FROM ({BAR_INDICATORS_SQL}) i WHERE return IS NOT NULL GROUP BY day_of_month
"""

DAILY_BREADTH_SQL = f"""
SELECT CAST(timestamp AS DATE) AS date, CAST(count(*) AS BIGINT) AS tickers,
  CAST(sum(CASE WHEN return > 0 THEN 1 ELSE 0 END) AS BIGINT) AS advancers,
  CAST(sum(CASE WHEN return < 0 THEN 1 ELSE 0 END) AS BIGINT) AS decliners,
  CAST(sum(CASE WHEN return = 0 THEN 1 ELSE 0 END) AS BIGINT) AS unchanged,
  avg(return) AS mean_return
FROM ({BAR_INDICATORS_SQL}) i WHERE return IS NOT NULL GROUP BY 1
"""

TICKER_SUMMARY_SQL = f"""
SELECT ticker, CAST(count(*) AS BIGINT) AS bars, CAST(min(timestamp) AS DATE) AS first_date,
  CAST(max(timestamp) AS DATE) AS last_date, avg(return) AS mean_return, stddev_samp(return) AS return_sd,
  CAST(sum(CASE WHEN close > open THEN 1 ELSE 0 END) AS BIGINT) AS up_days,
  100.0 * sum(CASE WHEN close > open THEN 1 ELSE 0 END) / count(*) AS win_rate_pct
FROM ({BAR_INDICATORS_SQL}) i GROUP BY ticker
"""

_DRIFT_COLUMNS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FT.NEXT_DAY_FEATURES)

FEATURE_DRIFT_BY_MONTH_SQL = f"""
WITH f AS (SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, {_DRIFT_COLUMNS}
           FROM ({NEXT_DAY_FEATURES_SQL}) n),
l AS (SELECT * FROM (UNPIVOT f ON {", ".join(FT.NEXT_DAY_FEATURES)} INTO NAME feature VALUE value) u
      WHERE value IS NOT NULL),
m AS (SELECT month, feature, count(*) AS rows, avg(value) AS mean, stddev_samp(value) AS sd FROM l GROUP BY ALL),
o AS (SELECT feature, avg(value) AS mean_all, stddev_samp(value) AS sd_all FROM l GROUP BY feature)
SELECT m.month, m.feature, CAST(m.rows AS BIGINT) AS rows, m.mean, m.sd,
       CASE WHEN o.sd_all <> 0 THEN (m.mean - o.mean_all) / o.sd_all END AS drift
FROM m JOIN o USING (feature)
"""

_SPLIT_RATIO_LIST = ", ".join(repr(r) for k in C.SPLIT_RATIOS for r in (k, 1.0 / k))

SPLIT_ADJUSTMENT_CHECK_SQL = f"""
WITH c AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY timestamp
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_close
           FROM ({CANONICAL_BARS_SQL}) b),
r AS (SELECT ticker, timestamp, prev_close, close, prev_close / close AS ratio FROM c
      WHERE prev_close IS NOT NULL AND close > 0),
m AS (SELECT r.*, (SELECT k FROM (SELECT unnest([{_SPLIT_RATIO_LIST}]) AS k, generate_subscripts([{_SPLIT_RATIO_LIST}], 1) AS i) s
                    WHERE abs(r.ratio / k - 1) <= 0.02 ORDER BY i LIMIT 1) AS matched_ratio FROM r)
SELECT * FROM m WHERE matched_ratio IS NOT NULL
"""

TICKER_PEERS_SQL = f"""
WITH r AS (SELECT ticker, timestamp, "return" AS x FROM ({BAR_INDICATORS_SQL}) i WHERE "return" IS NOT NULL),
p AS (
  SELECT a.ticker, b.ticker AS peer, CAST(count(*) AS BIGINT) AS days, corr(a.x, b.x) AS correlation
  FROM r a JOIN r b ON a.timestamp = b.timestamp AND a.ticker <> b.ticker
  GROUP BY a.ticker, b.ticker
  HAVING count(*) >= 100 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x)),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS INTEGER) AS rank FROM p)
SELECT ticker, peer, rank, correlation, days FROM k WHERE rank <= 10
"""
