"""Epoch-millisecond arithmetic. All expressions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.settings import DAY_MS

# Producers can send any 64-bit timestamp, so computed bounds are clamped to this range.
MIN_TIME_MS = -(2**63)
MAX_TIME_MS = 2**63 - 1

# Spark stores timestamps as 64-bit microseconds; this leaves headroom to add a window duration.
_TIMESTAMP_LIMIT_MS = 9 * 10**15


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def add_ms(time_ms: Column | str, duration_ms: int) -> Column:
    """Add a signed duration to a timestamp, clamping the result to the 64-bit range."""
    time_ms = as_column(time_ms)
    if duration_ms < 0:
        clamped = F.when(time_ms < MIN_TIME_MS - duration_ms, MIN_TIME_MS)
    else:
        clamped = F.when(time_ms > MAX_TIME_MS - duration_ms, MAX_TIME_MS)
    return clamped.otherwise(time_ms + duration_ms)


def elapsed_ms(start_ms: Column | str, end_ms: Column | str) -> Column:
    """Return ``end_ms - start_ms``, clamped to the 64-bit range."""
    start_ms = as_column(start_ms)
    end_ms = as_column(end_ms)
    limit = F.when(end_ms > start_ms, MAX_TIME_MS).when(end_ms < start_ms, MIN_TIME_MS)
    return F.coalesce(F.try_subtract(end_ms, start_ms), limit)


def widen_to_decimal(time_ms: Column | str) -> Column:
    """Cast a timestamp to decimal, for ordering a range frame whose bounds might exceed 64 bits."""
    return as_column(time_ms).cast("decimal(20,0)")


def floor_ms(time_ms: Column | str, interval_ms: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned interval. Supports times before 1970."""
    time_ms = as_column(time_ms)
    would_underflow = time_ms < MIN_TIME_MS + -MIN_TIME_MS % interval_ms
    return F.when(would_underflow, MIN_TIME_MS).otherwise(
        time_ms - F.pmod(time_ms, F.lit(interval_ms))
    )


def interval_index(time_ms: Column | str, interval_ms: int) -> Column:
    """Return a timestamp's epoch-aligned interval index. Unlike the bounds, it cannot overflow."""
    time_ms = as_column(time_ms)
    return F.call_function("div", time_ms, F.lit(interval_ms)) - (
        time_ms % interval_ms < 0
    ).cast("int")


def epoch_day(time_ms: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return interval_index(time_ms, DAY_MS)


def epoch_day_to_date(day: Column | str) -> Column:
    """Convert an epoch day to a date, or null if out of range (e.g. due to a faulty clock)."""
    return F.date_from_unix_date(as_column(day).try_cast("int"))


def utc_date(time_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return epoch_day_to_date(epoch_day(time_ms))


def received_ms() -> Column:
    """Return the record's ingestion time, floored to epoch milliseconds."""
    return F.unix_millis("received_at")


def fits_timestamp() -> Column:
    """Check whether ``event_time_ms`` fits a Spark timestamp (within 285,000 years of 1970)."""
    return F.col("event_time_ms").between(-_TIMESTAMP_LIMIT_MS, _TIMESTAMP_LIMIT_MS)


def format_interval(duration_ms: int) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration_ms} milliseconds"
