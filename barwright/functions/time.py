"""Time-zone independent day arithmetic.

Bars are keyed by the UTC calendar day. Spark's ``to_date`` and
``date_trunc`` follow the session time zone, so these helpers work on epoch
microseconds instead: the result is the same whatever the session zone is,
and everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    # Subtracting the remainder first makes the division exact, also before 1970.
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_midnight(day: str | Column) -> Column:
    """The UTC midnight that starts a calendar date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def epoch_millis_to_instant(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp (an instant; no zone involved)."""
    return F.timestamp_millis(_col(ms))


def iso_date_text(day: str | Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def parse_timestamp(text: str | Column) -> Column:
    """Text to a timestamp with Spark's ISO-8601 parser; text that is not a time is an error.

    ``to_timestamp`` raises on unparseable input when ANSI mode is on (the
    default), so bad rows stop the job instead of turning into NULLs.
    """
    return F.to_timestamp(_col(text))


def utc_today() -> Column:
    """Today's date in UTC, whatever the session time zone."""
    return utc_date(F.current_timestamp())
