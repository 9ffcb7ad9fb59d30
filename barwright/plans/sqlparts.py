"""Shared fragments of the portable SQL that states job results (DuckDB dialect).

Days are computed from epoch microseconds so the SQL does not depend on the
SQL session's time zone, exactly like the Spark jobs.
"""


def utc_day(col: str) -> str:
    """Epoch day number (UTC) of a timestamp."""
    return f"CAST(floor(epoch_us({col}) / 86400000000) AS BIGINT)"


def utc_date(col: str) -> str:
    """UTC calendar date of a timestamp."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({col}) / 86400000000) AS INTEGER))"


def day_to_date(day: str) -> str:
    """Calendar date of an epoch day number."""
    return f"(DATE '1970-01-01' + CAST({day} AS INTEGER))"


def day_to_midnight(day: str) -> str:
    """UTC midnight of an epoch day, as a zone-less timestamp."""
    return f"make_timestamp(CAST({day} AS BIGINT) * 86400000000)"


def as_utc(col: str) -> str:
    """A stored instant as a zone-less UTC timestamp."""
    return f"make_timestamp(epoch_us({col}))"
