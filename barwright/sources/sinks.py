"""Writing tables and CSV files.

Writers return what they wrote, read back from storage, so a caller (or a
test) sees exactly the persisted rows.
"""

from __future__ import annotations

import logging
import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.sources import storage

log = logging.getLogger(__name__)

# ISO-8601 instants with an explicit offset ("Z" for UTC) for CSV output.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
CSV_DATE_FORMAT = "yyyy-MM-dd"

# Characters that Spark writes as %XX in the folder names of partitions.
_UNSAFE = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> int:
    """Write ``df`` and return the number of rows written.

    The rows are checkpointed first (to the shared checkpoint folder), so the
    count and the write read the same materialised rows and the upstream plan
    runs once.
    """
    materialised = df.checkpoint()
    rows = materialised.count()
    writer = materialised.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(rows)


def write_sorted_csv(df: DataFrame, path: str, order: list[str], single_file: bool = True) -> None:
    """Replace ``path`` with a headed CSV of ``df`` in the given order.

    ``single_file=True`` produces one file, sorted and written by one task;
    ``False`` sorts range-partitioned across the cluster and keeps one ordered
    part file per range, for exports too large for one writer.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    (ordered.write.mode("overwrite")
     .option("header", True)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .option("dateFormat", CSV_DATE_FORMAT)
     .csv(path))


def write_csv_per_key(df: DataFrame, path: str, key: str, partitions: int | None = None) -> None:
    """One headed CSV file per value of ``key`` under ``path/<key>=<value>/``.

    Rows are clustered by key so each key is written by one task into one
    file. In an existing folder, dynamic partition overwrite replaces only the
    files of the keys present, leaving other keys' earlier files in place. A
    new folder on a disk is written by the tasks themselves: Hadoop's local
    file system starts a process for every file it creates, and the driver
    would then move the files one by one. The partition count is explicit
    (default: the cluster's parallelism), so adaptive execution cannot merge a
    small shuffle into one task that would then create every file in sequence.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    options = {"timestampFormat": CSV_TIMESTAMP_FORMAT, "dateFormat": CSV_DATE_FORMAT}
    folder = storage.disk_path(df.sparkSession, path)
    if folder and not storage.exists(df.sparkSession, path):
        _write_new_csv_per_key(df, folder, key, n, options)
        storage.touch(df.sparkSession, f"{path}/_SUCCESS")
        return
    (df.repartition(n, key).sortWithinPartitions(key)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("header", True)
     .options(**options)
     .partitionBy(key)
     .csv(path))


def _write_new_csv_per_key(df: DataFrame, folder: str, key: str, partitions: int, options: dict[str, str]) -> None:
    columns = [c for c in df.columns if c != key]
    header = df.sparkSession.range(1).select(F.to_csv(F.struct(*[F.lit(c).alias(c) for c in columns]))).first()[0]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((k, line) for batch in batches for k, line in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        files = 0
        for value, lines in groupby(rows, itemgetter(0)):
            name = _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__"
            home = f"{folder}/{_UNSAFE.sub(lambda c: f'%{ord(c[0]):02X}', key)}={name}"
            os.makedirs(home, exist_ok=True)
            # Renamed when complete, so that a repeated task replaces its file.
            part = f"{home}/.{uuid.uuid4().hex}"
            with open(part, "w", encoding="utf-8", newline="") as file:
                file.write(f"{header}\n")
                file.writelines(f"{line}\n" for _, line in lines)
            os.replace(part, f"{home}/part-00000.csv")
            files += 1
        yield pa.record_batch({"files": pa.array([files], pa.int64())})

    lines = df.select(F.nullif(F.col(key).cast("string"), F.lit("")).alias("key"), F.to_csv(F.struct(*columns), options).alias("line"))
    written = lines.repartition(partitions, "key").sortWithinPartitions("key").mapInArrow(write, "files long")
    log.info("%s: %s files", folder, written.agg(F.sum("files")).first()[0])


def next_output(spark: SparkSession, home: str) -> str:
    """A new folder below ``home`` for a job's output, to be made current by ``publish``.

    Outputs are numbered and never overwritten, so readers of the current one are not disturbed by
    a run that is still writing or that stopped."""
    taken = [int(n[1:]) for n in storage.children(spark, home) if n.startswith("v")]
    return f"{home}/v{max(taken, default=0) + 1:08d}"


def publish(spark: SparkSession, output: str) -> None:
    """Make a finished ``next_output`` the current output of its job."""
    storage.touch(spark, f"{output}/_PUBLISHED")


def is_published(spark: SparkSession, output: str) -> bool:
    """Whether ``output`` was finished."""
    return storage.exists(spark, f"{output}/_PUBLISHED")


def current_output(spark: SparkSession, home: str) -> str | None:
    """The newest published output below ``home``; None before the first."""
    for name in reversed(storage.children(spark, home)):
        if is_published(spark, f"{home}/{name}"):
            return f"{home}/{name}"
    return None


def write_report(spark: SparkSession, report: dict[str, int], path: str) -> None:
    """Log the counts of a load and keep them as a one-row table at ``path``."""
    log.info("%s: %s", path, report)
    spark.createDataFrame([tuple(report.values())], ", ".join(f"{k} long" for k in report)).write.parquet(path)


def read_csv(spark: SparkSession, path: str, schema, mode: str = "FAILFAST") -> DataFrame:
    """Read headed CSV with a fixed schema by position; a bad row fails the read."""
    return (spark.read.schema(schema).option("header", True).option("mode", mode)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path))


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Save ``df`` as the catalog table ``catalog.schema.table`` (or ``schema.table``).

    The schema is created if it does not exist. A name without a schema part
    is rejected, so a job never writes to whatever schema happens to be current.
    """
    parts = name.split(".")
    if len(parts) not in (2, 3) or not all(p.strip() for p in parts):
        raise ValueError(f"table name must be schema.table or catalog.schema.table, got {name!r}")
    spark = df.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {'.'.join(parts[:-1])}")
    df.write.mode(mode).saveAsTable(name)
    return spark.table(name)
