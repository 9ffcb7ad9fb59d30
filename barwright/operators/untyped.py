"""Headed CSV files of unknown column types, held as text lines.

Files with equal headers form one table. A column gets the first of ``long``, ``double``, ``date``,
``timestamp`` and ``string`` that all its non-empty cells fit as they are written; empty cells are NULL, and
an all-empty column is ``string``. A file with a data line of another field count than its header is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.operators.joins import join_small
from barwright.operators.landing import DECIMAL, non_empty_lines, parse_time

_WHOLE = r"\A[+-]?[0-9]+\z"


def _typed(cell: Column) -> dict[str, Column]:
    """The value of a cell in each type, narrowest first; NULL where it does not fit."""
    return {
        "long": F.when(cell.rlike(_WHOLE), cell.try_cast("long")),
        "double": F.when(cell.rlike(DECIMAL), cell.cast("double")),
        "date": F.when(F.length(cell) == 10, parse_time(cell).cast("date")),
        "timestamp": parse_time(cell),
    }


def split_files(lines: DataFrame) -> DataFrame:
    """Data lines as ``file_id, header, cells, fits``; ``fits`` is false where the field count differs from the header's."""
    kept = non_empty_lines(lines)
    first = kept.groupBy("file_id").agg(F.min(F.struct("line_no", "text")).alias("first"))
    names = F.transform(F.split("first.text", ",", -1), lambda n: F.lower(F.trim(n)))
    cells = F.split("text", ",", -1)
    return (join_small(kept, first, ["file_id"]).where(F.col("line_no") != F.col("first.line_no"))
            .select("file_id", F.array_join(names, ",").alias("header"), cells.alias("cells"),
                    (F.size(cells) == F.size(names)).alias("fits")))


def rejected_files(split: DataFrame) -> DataFrame:
    """``file_id``, ``header`` and ``bad_lines`` of files with lines of another field count."""
    return split.where(~F.col("fits")).groupBy("file_id", "header").agg(F.count(F.lit(1)).alias("bad_lines"))


def accepted_lines(split: DataFrame) -> DataFrame:
    """``header`` and ``cells`` of all data lines of the files that are not rejected."""
    return join_small(split, rejected_files(split).select("file_id"), ["file_id"], "left_anti").select("header", "cells")


def column_types(accepted: DataFrame) -> DataFrame:
    """One row per column of each header: ``header, position, name, type, rows, nulls``; positions start at 1."""
    cells = (accepted.select("header", F.posexplode("cells").alias("at", "cell"))
             .withColumn("cell", F.when(F.col("cell") != "", F.col("cell"))))
    values = _typed(F.col("cell"))
    counts = cells.groupBy("header", "at").agg(
        F.count(F.lit(1)).alias("rows"), F.count("cell").alias("filled"),
        *[F.count(value).alias(f"as_{name}") for name, value in values.items()])
    fitting = [F.when((F.col("filled") > 0) & (F.col(f"as_{name}") == F.col("filled")), F.lit(name)) for name in values]
    return counts.select(
        "header", (F.col("at") + 1).alias("position"), F.get(F.split("header", ",", -1), F.col("at")).alias("name"),
        F.coalesce(*fitting, F.lit("string")).alias("type"), "rows", (F.col("rows") - F.col("filled")).alias("nulls"))


def typed_rows(accepted: DataFrame, header: str, types: list[str]) -> DataFrame:
    """The rows of one header's table. A name that is empty or repeated gets its position appended."""
    names = header.split(",")
    columns = []
    for i, (name, kind) in enumerate(zip(names, types, strict=True)):
        cell = F.when(F.get("cells", F.lit(i)) != "", F.get("cells", F.lit(i)))
        unique = name if name and names.count(name) == 1 else f"{name}_{i + 1}"
        columns.append((_typed(cell) | {"string": cell})[kind].alias(unique))
    return accepted.where(F.col("header") == header).select(*columns)
