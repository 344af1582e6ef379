"""Additional streaming jobs on the stored topic: live tables, sessions, shopping and expiry."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.plans.runs import run_append_job, catch_up, create_job
from clicktide.sources import tables
from clicktide.streaming import (
    live_tables,
    running_counts,
    shopping,
    timeouts,
    watermarked,
    window_counts,
)
from clicktide.streaming.batches import read_output, read_quarantine
from clicktide.streaming.message_log import derive_job_config, start_jobs
from clicktide.streaming.runtime import StreamJob, await_termination


def running_count_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts per user, resetting after 30 minutes of inactivity."""
    return run_append_job(spark, data_dir, running_counts.start_expiring_count)


def stream_running_count_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts on the topic, initialized from each user's archived event count."""
    history = tables.read_user_events(spark, data_dir)
    counts = run_append_job(
        spark, data_dir, running_counts.start_running_count, history=history
    )
    return counts.drop("message")


def stream_user_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's event count and latest activity from the topic and return the table."""
    output_path = catch_up(spark, data_dir, live_tables.start_user_state)
    return live_tables.open_user_state_table(spark, output_path).read()


def stream_minute_counts_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute counts, including open windows and all late events."""
    output_path = catch_up(spark, data_dir, live_tables.start_live_counts)
    return live_tables.open_live_counts_table(spark, output_path).read()


def stream_retry_free_click_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect click bursts after deduplication so producer retries cannot trigger alerts."""
    return run_append_job(spark, data_dir, window_counts.start_retry_free_alerts)


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's sessions that closed after 30 seconds of event-time inactivity."""
    return run_append_job(spark, data_dir, timeouts.start_closed_sessions)


def stream_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session job and read the remaining open sessions from its checkpoint."""
    job = create_job(spark, tables.topic_path(data_dir))
    await_termination(timeouts.start_closed_sessions(spark, job))
    return timeouts.read_open_sessions(spark, job.checkpoint)


def stream_section_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and the top user's events per site section and closed minute window."""
    pages = tables.site_pages(spark, data_dir)
    return run_append_job(
        spark, data_dir, watermarked.start_section_traffic, pages=pages
    )


def stream_abandoned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find basket events with no subsequent basket or payment event within five minutes."""
    pages = tables.site_pages(spark, data_dir)
    return run_append_job(
        spark, data_dir, shopping.start_abandoned_baskets, pages=pages
    )


def stream_payments_after_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment-page events within five minutes after a click burst by the same user."""
    pages = tables.site_pages(spark, data_dir)
    return run_append_job(
        spark, data_dir, shopping.start_payments_after_burst, pages=pages
    )


def stream_jobs_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four streaming jobs concurrently and return each job's quarantined records."""
    pages = tables.site_pages(spark, data_dir)
    jobs = {
        "stream_closed_sessions": timeouts.start_closed_sessions,
        "stream_section_traffic": partial(
            watermarked.start_section_traffic, pages=pages
        ),
        "stream_retry_free_click_alerts": window_counts.start_retry_free_alerts,
        "stream_user_state_upsert": live_tables.start_user_state,
    }
    base_job = create_job(spark, tables.topic_path(data_dir))
    await_termination(*start_jobs(spark, base_job, jobs).values())
    quarantine_dfs = [
        read_quarantine(spark, derive_job_config(base_job, name)).select(
            F.lit(name).alias("job_name"), "*"
        )
        for name in jobs
    ]
    return reduce(lambda acc, df: acc.union(df), quarantine_dfs).drop("received_at")


def wall_clock_idle_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all topic sessions, closing the final ones on a 30-second processing-time timeout."""
    job = create_job(
        spark, tables.topic_path(data_dir), trigger_ms=StreamJob.trigger_ms
    )
    timeouts.run_until_idle(spark, job)
    return read_output(spark, job.output)
