"""UTC calendar expressions that don't depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _period_start(timestamp_col: str, period_us: int) -> Column:
    micros = unix_micros(timestamp_col)
    return micros - pmod(micros, lit(period_us))


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_period_start(timestamp_col, HOUR_US))


def utc_epoch_day(timestamp_col: str) -> Column:
    """Return the number of whole UTC days from 1970-01-01 to a timestamp."""
    return call_function("div", _period_start(timestamp_col, DAY_US), lit(DAY_US)).cast(
        "int"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(utc_epoch_day(timestamp_col))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)
