"""Streaming daily bars from the trade feed with a lateness bound.

A trade counts only if its first delivery arrives before its day's deadline:
the UTC midnight after the trade plus the lateness ``L``. The filter is a
per-row test, so it is deterministic whatever the micro-batching.

The deadline is also the event-time column. A trade is its earliest
delivery: deliveries are reduced per (trade_id, deadline) with ``min_by`` on
``received_at``, then bars are aggregated per (ticker, day, deadline). Both
stateful aggregations share one watermark of ``max(deadline) - (1 day + L)``.
Because the feed arrives in ``received_at`` order and a trade's deadline is at
most ``1 day + L`` after its own time, every row behind that watermark would
fail the deadline test anyway, so no counted trade is ever dropped as late,
and the state of a day (its bar and its trade ids) is released once the bar
is final. A bar is emitted exactly once, in append mode, after its day's
deadline has passed.

Trades without a price stay in the stream so that they advance event time,
but they contribute nothing to a bar; a ticker-day with no priced trade
yields no bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.functions import utc_date, utc_midnight
from barwright.schemas import TRADE_SCHEMA


def trade_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trade reports arriving as Parquet files, read with the explicit trade schema."""
    reader = spark.readStream.schema(TRADE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def final_daily_bars(trades: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Streaming daily bars (ticker, timestamp, open, close, volume, trades), each emitted once final."""
    hours = int(lateness_hours)
    deadline = utc_midnight(F.date_add(utc_date("ts"), 1)) + F.make_interval(hours=F.lit(hours))
    delay = f"{24 + hours} hours"
    in_time = (trades.select("trade_id", "ticker", "ts", "price", "size", "received_at",
                             utc_date("ts").alias("day"), deadline.alias("deadline"))
               .withWatermark("deadline", delay)
               .where(F.col("received_at") < F.col("deadline")))
    first = F.min_by(F.struct("ticker", "day", "ts", "price", "size"), F.col("received_at"))
    counted = (in_time.groupBy("trade_id", "deadline").agg(first.alias("t"))
               .select("trade_id", "deadline", "t.*"))
    priced = F.col("price").isNotNull()
    opening = F.min(F.when(priced, F.struct("ts", "trade_id", "price")))
    closing = F.max(F.when(priced, F.struct("ts", "trade_id", "price")))
    bars = (counted.groupBy("ticker", "day", "deadline")
            .agg(opening.alias("f"), closing.alias("l"),
                 F.sum(F.when(priced, F.coalesce("size", F.lit(0)))).alias("v"),
                 F.count(F.when(priced, F.lit(1))).alias("n")))
    return bars.where(F.col("n") > 0).select(
        "ticker", utc_midnight("day").alias("timestamp"), F.col("f.price").alias("open"),
        F.col("l.price").alias("close"), F.col("v").cast("double").alias("volume"),
        F.col("n").cast("long").alias("trades"))


def start_trade_bars(bars: DataFrame, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append final bars to a Parquet table (the file sink is exactly-once with its checkpoint)."""
    writer = (bars.writeStream.outputMode("append").format("parquet")
              .option("path", output_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
