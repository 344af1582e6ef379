"""Session and timeout reports computed from the archive."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.messages import session_message
from clicktide.operators import sessions, timers
from clicktide.sources import tables
from clicktide.storage.keyed_table import overwrite_table
from clicktide.storage.workspace import unique_folder_path


def session_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's session timeouts after 30 seconds of event-time inactivity."""
    return sessions.find_inactivity_gaps(tables.read_user_events(spark, data_dir))


def session_timeouts_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeouts that streaming timers would fire for events in arrival order."""
    fired_timers = timers.find_fired_timers(tables.read_user_events(spark, data_dir))
    return fired_timers.withColumnRenamed("timer_ms", "timeout_ms")


def session_timer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events in arrival order and return the outcome of each event's inactivity timer."""
    return timers.compute_timer_outcomes(tables.read_user_events(spark, data_dir))


def session_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event echo and timeout lines the streaming timer job would log for the archive."""
    events = tables.read_user_events(spark, data_dir)
    log_entries = timers.build_session_log(events, timers.find_fired_timers(events))
    return log_entries.withColumn("message", session_message())


def timeout_meaning_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival-order timers with event-time gaps to find missed and spurious timeouts."""
    return timers.find_timeout_mismatches(tables.read_user_events(spark, data_dir))


def user_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the session table, overwriting any existing table in ``folder``."""
    details = sessions.build_session_details(tables.read_user_events(spark, data_dir))
    return overwrite_table(
        details,
        folder or unique_folder_path(spark, "sessions"),
        ["user_id", "session_no"],
    )


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and durations across inactivity gaps to help tune the timeout."""
    return sessions.sweep_session_gaps(tables.read_user_events(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open session counts and peak concurrency per minute for capacity planning."""
    return sessions.concurrent_sessions(tables.read_user_events(spark, data_dir))


def daily_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions by day and by whether they contain a click burst."""
    return sessions.summarize_daily_sessions(tables.read_user_events(spark, data_dir))
