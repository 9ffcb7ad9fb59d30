"""Streaming upserts of vendor responses and landing files into the bar table.

Each micro-batch is applied with the same merge as the batch jobs: its
responses (or files) take effect in fetch (or landing) order inside the
micro-batch, and micro-batches arrive in that order because the file source
hands out files oldest first. Replaying a micro-batch after a restart is a
no-op, since applying a batch twice equals applying it once, and the bar
table's staged month swap recovers from a stop in the middle of a write.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.operators import landing as L
from barwright.operators import upsert as U
from barwright.plans.ingest import landing_batch, parsed_landing_lines, vendor_batch
from barwright.schemas import AGG_RESPONSE_SCHEMA, LANDING_LINE_SCHEMA

log = logging.getLogger(__name__)


def response_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Vendor responses landing as Parquet files, read with the explicit payload schema."""
    reader = spark.readStream.schema(AGG_RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def landing_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing-file lines arriving as Parquet files; every Parquet file holds whole landing files."""
    reader = spark.readStream.schema(LANDING_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _record(spark: SparkSession, report_path: str | None, batch_id: int, report: dict) -> None:
    log.info("micro-batch %s: %s", batch_id, report)
    if report_path:
        row = [(batch_id, int(report.get("rows_loaded", 0)), int(report.get("total_rows", 0)),
                int(report.get("quarantined_lines", 0)))]
        (spark.createDataFrame(row, "batch_id long, rows_loaded long, total_rows long, quarantined_lines long")
         .write.mode("overwrite").parquet(f"{report_path}/batch_id={batch_id}"))


def start_vendor_ingest(responses: DataFrame, table_path: str, checkpoint: str, report_path: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Upsert every micro-batch of vendor responses into the bar table at ``table_path``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        report = U.upsert_bars(spark, table_path, vendor_batch(batch))
        _record(spark, report_path, batch_id, report)

    writer = responses.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_landing_ingest(lines: DataFrame, table_path: str, checkpoint: str, quarantine_path: str,
                         report_path: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Validate, quarantine and upsert every micro-batch of landing files."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = parsed_landing_lines(batch)
        bad = L.bad_lines(files).withColumn("batch_id", F.lit(batch_id))
        quarantined = bad.count()
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        report = U.upsert_bars(spark, table_path, landing_batch(files))
        report["quarantined_lines"] = quarantined
        _record(spark, report_path, batch_id, report)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
