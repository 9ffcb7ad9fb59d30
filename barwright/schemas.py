"""Schemas of the tables the jobs read and write.

Payloads and CSV files are always read with these explicit schemas, never
inferred, so that a malformed file cannot silently change a column type.
"""

from pyspark.sql import types as T

BAR_COLUMNS = ["ticker", "timestamp", "open", "close", "volume"]

# The stored daily bar table: one row per ticker and UTC day, at midnight.
BAR_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

# One element of a vendor daily-aggregate payload.
VENDOR_BAR = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("transactions", T.LongType()),
])

AGG_RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("adjusted", T.BooleanType()),
    T.StructField("query_count", T.IntegerType()),
    T.StructField("results_count", T.IntegerType()),
    T.StructField("range_from", T.DateType()),
    T.StructField("range_to", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("results", T.ArrayType(VENDOR_BAR)),
])

TRADE_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
    T.StructField("received_at", T.TimestampType()),
])

LANDING_LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("backfill_days", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

# Columns of a prediction table, in order.
PREDICTION_COLUMNS = ["timestamp", "ticker", "prediction", "probability", "actual_return", "load_date"]
