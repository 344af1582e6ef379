"""Core rules applied to the shared ``events`` table, rescaled for its low daily event volume."""

from pyspark.sql import DataFrame, SparkSession

from clicktide import schemas
from clicktide.functions.events import has_time
from clicktide.operators.bursts import detect_burst_windows
from clicktide.operators.lateness import filter_closed
from clicktide.operators.sessions import session_timeouts
from clicktide.plans.runs import create_job
from clicktide.settings import DAY_MS, HOUR_MS, BurstRule
from clicktide.sources import tables
from clicktide.sources.topics import stream_files
from clicktide.streaming import watermarked
from clicktide.streaming.batches import read_output
from clicktide.streaming.runtime import start_append_stream, await_termination

SPARSE_BURST_RULE = BurstRule(window_ms=DAY_MS, slide_ms=4 * HOUR_MS, threshold=2)
SPARSE_SESSION_GAP_MS = 6 * HOUR_MS


def shared_events_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table's files and count events per user and closed daily window."""
    source_path = tables.table_path(data_dir, "events")
    events = tables.from_shared_schema(
        stream_files(spark, source_path, schemas.SHARED_EVENTS_SCHEMA)
    )
    watermarked_events = watermarked.with_watermark(events.where(has_time()))
    job = create_job(spark, source_path)
    await_termination(
        start_append_stream(
            watermarked.count_by_tumbling_window(watermarked_events, DAY_MS), job
        )
    )
    return read_output(spark, job.output)


def shared_events_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-day windows, sliding every four hours, in which a user has more than two clicks."""
    return detect_burst_windows(
        tables.read_shared_events(spark, data_dir), SPARSE_BURST_RULE
    )


def shared_events_session_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session and its timeout using a six-hour inactivity gap."""
    sessions = session_timeouts(
        tables.read_shared_events(spark, data_dir), SPARSE_SESSION_GAP_MS
    )
    return sessions.select("user_id", "session_start_ms", "timeout_ms", "event_count")


def shared_events_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions closed by the table's final watermark, using a six-hour inactivity gap."""
    sessions = shared_events_session_timeouts(spark, data_dir)
    return filter_closed(
        sessions, "timeout_ms", tables.read_shared_events(spark, data_dir)
    )
