"""Predicates on events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK = "click"


def is_click() -> Column:
    """Check whether the event type equals ``click`` (null-safe, case- and whitespace-sensitive)."""
    return F.col("event_type").eqNullSafe(CLICK)


def has_user() -> Column:
    """Check whether ``user_id`` is non-null. An empty string is a valid user ID."""
    return F.col("user_id").isNotNull()


def has_time() -> Column:
    """Check whether the event time is positive. Missing timestamps default to 0."""
    return F.col("event_time_ms") > 0
