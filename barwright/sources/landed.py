"""Readers for landed files: landing CSV folders and vendor JSON payloads.

Landing CSV files are read whole (``wholetext``), one row per file, and split
into numbered lines, so the same validation as for the line table applies:
headers are checked, every line is parsed by position and a file with any
bad line is rejected as a unit. A landing file holds one ticker's bars (a few
hundred lines), so reading it whole keeps each task's input bounded.
Vendor payloads are JSON documents read with the explicit response schema,
never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.schemas import AGG_RESPONSE_SCHEMA


def read_landing_folder(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Landing CSV files under ``path`` as lines: file_id, file_name, landed_at, line_no, line.

    ``file_id`` is a hash of the file's path, ``landed_at`` its modification
    time; line numbers start at 1 with the header.
    """
    files = (spark.read.text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern)
             .select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("landed_at"),
                     F.col("value")))
    lines = files.select(
        F.xxhash64("file_name").alias("file_id"), "file_name", "landed_at",
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"))
    # A final newline leaves one empty trailing element; empty lines are ignored downstream anyway.
    return lines.select("file_id", "file_name", "landed_at", (F.col("pos") + 1).cast("int").alias("line_no"),
                        "line")


def read_vendor_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed vendor responses (JSON lines) with the explicit response schema."""
    return spark.read.schema(AGG_RESPONSE_SCHEMA).option("mode", "PERMISSIVE").json(path)
