"""UTC time arithmetic, independent of the session time zone. Inputs are SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_seconds, trunc

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the epoch."""
    return expr(f"floor(unix_seconds({timestamp}) / {bucket_seconds})")


def time_bucket_start(timestamp: str, bucket_seconds: int) -> Column:
    """Return the start of the time bucket containing the timestamp."""
    return timestamp_seconds(time_bucket(timestamp, bucket_seconds) * bucket_seconds)


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_day(timestamp), "month")


def epoch_millis_to_date(millis: str) -> Column:
    """Convert epoch milliseconds to a date. Values of 0 or less mean unknown and return null."""
    days = f"try_cast({millis} DIV {DAY * 1000} AS INT)"
    return expr(f"IF({millis} > 0, date_from_unix_date({days}), NULL)")


def as_utc(timestamp_ntz: str) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    since_epoch = f"{timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return expr(f"timestamp_seconds(CAST({since_epoch} AS DECIMAL(18, 6)))")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")
