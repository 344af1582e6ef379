"""The four core streaming jobs over the stored topic, run alone, concurrently or on a schedule."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicktide.jobs import history
from clicktide.plans.runs import run_append_job, create_job
from clicktide.sources import tables
from clicktide.storage.workspace import unique_folder_path
from clicktide.streaming import (
    message_log,
    running_counts,
    timeouts,
    watermarked,
    window_counts,
)
from clicktide.streaming.batches import read_output
from clicktide.streaming.replay import replay_in_deliveries
from clicktide.streaming.runtime import await_termination


def running_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the user's running event count for every valid event on the topic."""
    return run_append_job(spark, data_dir, running_counts.start_running_count)


def minute_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's events per closed one-minute event-time window, dropping late events."""
    return run_append_job(spark, data_dir, window_counts.start_window_count)


def minute_count_by_slowest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit per-minute counts, closing a window only when every topic partition has passed it."""
    start_job = window_counts.start_window_count
    partitions = _get_active_partitions(spark, data_dir)
    return run_append_job(spark, data_dir, start_job, wait_for_partitions=partitions)


def click_burst_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on users with more than 10 on-time clicks in a closed 30-second sliding window."""
    return run_append_job(spark, data_dir, window_counts.start_burst_alerts)


def session_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every event and emit a timeout whenever a 30-second inactivity timer fires."""
    return run_append_job(spark, data_dir, timeouts.start_session_timers)


def all_jobs_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four jobs concurrently and count the occurrences of each log line per job."""
    return _count_logged_lines(spark, data_dir)


def all_jobs_by_slowest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the four jobs' log lines with the watermark following the slowest partition.

    This prevents data loss when a partition stalls.
    """
    return _count_logged_lines(
        spark, data_dir, wait_for_partitions=_get_active_partitions(spark, data_dir)
    )


def history_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive, replay it through the four jobs and summarize their output per user."""
    job = create_job(spark, unique_folder_path(spark, "topic"))
    history.replay_history(
        tables.archive(spark, data_dir), job.source, job.output, job.checkpoint
    )
    return history.summarize_users(spark, job.output)


def minute_count_hourly_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit per-minute counts, restarting the job for each hour of records."""
    return _run_hourly(spark, data_dir, watermarked.start_batch_window_count)


def session_timeout_hourly_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit event-time session timeouts, keeping open sessions in state across hourly runs."""
    return _run_hourly(spark, data_dir, timeouts.start_session_timeouts)


def _get_active_partitions(spark: SparkSession, data_dir: str) -> list[int]:
    partitions = (
        tables.read_topic_events(spark, data_dir).select("topic_partition").distinct()
    )
    return sorted(partition_id for (partition_id,) in partitions.collect())


def _count_logged_lines(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    shared_job = create_job(spark, tables.topic_path(data_dir))
    await_termination(
        *message_log.start_core_jobs(spark, shared_job, **parameters).values()
    )
    return message_log.count_log_messages(spark, shared_job.output)


def _run_hourly(
    spark: SparkSession, data_dir: str, start_job: Callable[..., StreamingQuery]
) -> DataFrame:
    output = unique_folder_path(spark, "output")
    checkpoint = unique_folder_path(spark, "checkpoint")
    replay_in_deliveries(tables.topic(spark, data_dir), start_job, output, checkpoint)
    return read_output(spark, output)
