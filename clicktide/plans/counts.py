"""Event counts over the archive."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.events import CLICK
from clicktide.operators import counts
from clicktide.operators.lateness import filter_closed
from clicktide.schemas import EVENT_FIELDS
from clicktide.sources import tables


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived events whose type is exactly ``click``, including those without a user."""
    clicks = counts.filter_by_event_type(tables.archive(spark, data_dir), CLICK)
    return clicks.select("arrival_seq", *EVENT_FIELDS)


def running_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived event with its user's running count in arrival order."""
    events_with_counts = counts.with_running_counts(
        tables.read_user_events(spark, data_dir)
    )
    return events_with_counts.select(
        "arrival_seq", "user_id", "event_id", "event_count"
    )


def tumbling_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's events per event-time minute, including late events and open windows."""
    return counts.count_tumbling_windows(tables.read_user_events(spark, data_dir))


def tumbling_user_counts_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute counts for closed windows, leaving open windows to the streaming job."""
    events = tables.read_user_events(spark, data_dir)
    return filter_closed(counts.count_tumbling_windows(events), "window_end_ms", events)


def top_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users per hour, with their share of that hour's events."""
    return counts.rank_top_users_per_hour(tables.read_user_events(spark, data_dir))


def activity_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and exact distinct users per minute, hour and day, by event type and overall."""
    return counts.build_activity_rollup(tables.read_user_events(spark, data_dir))


def user_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a user's event count exceeds three times their baseline.

    The baseline is computed from the user's active minutes in the preceding week.
    """
    return counts.detect_rate_spikes(tables.read_user_events(spark, data_dir))
