"""Reading the stored tables of a table folder.

A table folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Readers select only the columns a job needs, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.functions import nan_to_null
from barwright.schemas import AGG_RESPONSE_SCHEMA, BAR_COLUMNS


def table_path(root: str, name: str) -> str:
    """The Parquet dataset of table ``name`` in a table folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A table of a table folder, reduced to ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_bar_store(spark: SparkSession, root: str) -> DataFrame:
    """The stored bar table as it is: five columns, duplicates and NaN kept."""
    return read_table(spark, root, "bar_store", BAR_COLUMNS)


def bars_nan_as_null(bars: DataFrame) -> DataFrame:
    """Bars with NaN prices and volumes read as NULL."""
    return bars.select(
        "ticker", "timestamp",
        nan_to_null("open").alias("open"),
        nan_to_null("close").alias("close"),
        nan_to_null("volume").alias("volume"),
    )


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Vendor responses read with the fixed payload schema, never the file's own."""
    return spark.read.schema(AGG_RESPONSE_SCHEMA).parquet(table_path(root, "agg_responses"))
