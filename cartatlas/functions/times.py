"""Column expressions for epoch seconds and UTC dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartatlas.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The last second of 2099. Larger values are milliseconds sent by mistake; 0 and -1 are sentinels for "unknown".
LAST_VALID_TS = 4_102_444_799


def is_valid_time(ts: ColumnOrName) -> Column:
    """Return whether the value is within the valid range of epoch seconds."""
    return as_column(ts).between(1, LAST_VALID_TS)


def period_number(ts: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of complete periods since the epoch for a non-negative timestamp."""
    return F.call_function("div", ts, F.lit(period_seconds))


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date, or null if the timestamp is invalid."""
    return F.when(
        is_valid_time(ts), F.date_from_unix_date(period_number(ts, DAY).cast("int"))
    )


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of the UTC month, or null if the timestamp is invalid."""
    return F.trunc(utc_date(ts), "month")


def epoch_seconds(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to whole epoch seconds."""
    return (
        as_column(timestamp_ntz) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("long")
