"""Continuous scoring: keep the prediction table current as the ingest stream changes bars.

Each micro-batch of vendor responses is first upserted into the bar table.
Then the months from the earliest one it touched on are scored again and
replaced in the prediction table, which is partitioned by month like the bars.
Only those months of the bar table are read, and a few before them: a score
needs the 20 bars before its own. Tickers that traded too rarely for that are
looked up in the older months too. Until a first complete scoring has been
written, every month is scored. Predictions are never carried over from the
table being replaced, so a micro-batch that stopped half-way is made good by
its replay.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.functions import utc_date
from barwright.operators import bars as B
from barwright.operators import upsert as U
from barwright.operators.joins import join_small
from barwright.plans.ingest import vendor_batch
from barwright.plans.models import score_all_bars
from barwright.sources import storage

log = logging.getLogger(__name__)

#: Reaches back over the 20 trading days before a month, holidays included.
CONTEXT_DAYS = 45

_COMPLETE = "_COMPLETE"


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Replace the months present in ``predictions``."""
    (predictions.withColumn(U.MONTH, F.date_format(utc_date("timestamp"), "yyyy-MM")).repartition(U.MONTH).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(U.MONTH).parquet(path))


def bars_to_score(spark: SparkSession, table_path: str, start: dt.date) -> DataFrame:
    """The stored bars of the months from ``start`` on, and as many earlier ones as their features need."""
    bars = U.read_bar_table(spark, table_path, (start - dt.timedelta(days=CONTEXT_DAYS)).replace(day=1)).checkpoint()
    back = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("timestamp")))
    before = B.canonical_bars(bars.where(utc_date("timestamp") < F.lit(start))).withColumn("_back", back)
    # Returns carry the last known values on, so one has to lie at or before the first bar that features look at.
    known = before.where("_back >= 20").groupBy("ticker").agg(F.count("close").alias("_closes"), F.count("volume").alias("_volumes"))
    lacking = bars.select("ticker").distinct().join(known.where("_closes > 0 and _volumes > 0"), "ticker", "left_anti").checkpoint()
    if lacking.isEmpty():
        return bars
    older = U.read_bar_table(spark, table_path, before=(start - dt.timedelta(days=CONTEXT_DAYS)).replace(day=1))
    return bars.unionByName(join_small(older, lacking, ["ticker"]).select(bars.columns))


def score_stored_bars(spark: SparkSession, table_path: str, model_path: str, start: dt.date | None = None, as_of=None) -> DataFrame:
    """Predictions for every stored bar with complete features, of all months or from the first of the month ``start`` on."""
    if start is None:
        return score_all_bars(B.canonical_bars(U.read_bar_table(spark, table_path)), model_path, as_of)
    scored = score_all_bars(B.canonical_bars(bars_to_score(spark, table_path, start)), model_path, as_of)
    return scored.where(utc_date("timestamp") >= F.lit(start))


def start_scoring(responses: DataFrame, table_path: str, model_path: str, predictions_path: str,
                  checkpoint: str, as_of=None, available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into the bar table, then score the months from the first it touched on."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = vendor_batch(batch).checkpoint()
        report = U.upsert_bars(spark, table_path, keys)
        complete = f"{predictions_path}/{_COMPLETE}"
        start = keys.agg(F.trunc(F.min("day"), "month")).first()[0]
        if not storage.exists(spark, complete):
            write_predictions(score_stored_bars(spark, table_path, model_path, None, as_of), predictions_path)
        elif start is not None:
            write_predictions(score_stored_bars(spark, table_path, model_path, start, as_of), predictions_path)
        storage.touch(spark, complete)
        log.info("micro-batch %s: %s", batch_id, report)

    writer = responses.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
