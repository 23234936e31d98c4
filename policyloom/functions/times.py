"""Time expressions that are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel end time for open-ended periods, in microseconds. Later than any real timestamp.
OPEN_END_MICROS = 2**62


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def whole(micros: Column, unit: int) -> Column:
    """Convert microseconds to whole `unit`s using floor division."""
    return call_function("div", micros - pmod(micros, lit(unit)), lit(unit))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def period_end(valid_to: Column | str = "valid_to") -> Column:
    """Return the end of a validity period in microseconds, or `OPEN_END_MICROS` if it is still open."""
    return coalesce(unix_micros(valid_to), lit(OPEN_END_MICROS))


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp. `to_date` would use the session time zone."""
    return date_from_unix_date(whole(unix_micros(moment), DAY).cast("int"))
