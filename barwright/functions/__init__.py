"""Column expressions shared by the operators."""

from barwright.functions.numeric import full_window, nan_to_null, relative_change
from barwright.functions.time import (
    epoch_millis_to_instant,
    iso_date_text,
    parse_timestamp,
    utc_date,
    utc_today,
    utc_midnight,
)

__all__ = [
    "epoch_millis_to_instant",
    "full_window",
    "iso_date_text",
    "nan_to_null",
    "parse_timestamp",
    "relative_change",
    "utc_date",
    "utc_today",
    "utc_midnight",
]
