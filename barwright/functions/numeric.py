"""Numeric expressions with pandas-like missing-value rules.

* NaN is treated as missing: it is turned into SQL NULL on entry, because
  Spark orders NaN above every number and ``NaN > 0`` is true.
* A rolling statistic is defined only when its whole frame holds values
  (pandas' ``rolling(n)`` semantics); a bare Spark window would aggregate a
  partial frame.
* A relative change divides with ``try_divide``, so a zero or missing base
  gives NULL instead of an error (ANSI mode) or an infinity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def nan_to_null(c: str | Column) -> Column:
    """NaN as NULL, other values unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def full_window(agg: Callable[[Column], Column], c: str, frame: WindowSpec, n: int) -> Column:
    """``agg(c)`` over ``frame`` when the frame holds ``n`` non-null values, else NULL."""
    return F.when(F.count(F.col(c)).over(frame) == n, agg(F.col(c)).over(frame))


def relative_change(current: Column, base: Column) -> Column:
    """``current / base - 1``; NULL when either is NULL or the base is 0."""
    return F.try_divide(current, base) - F.lit(1.0)
