"""Run the four core jobs concurrently on one topic, writing to a shared log directory."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.settings import (
    ALLOWED_DELAY_MS,
    BURST_RULE,
    COUNT_WINDOW_MS,
    SESSION_GAP_MS,
    BurstRule,
)
from clicktide.storage.files import join_path
from clicktide.streaming.batches import read_output
from clicktide.streaming.running_counts import start_running_count
from clicktide.streaming.runtime import StreamJob
from clicktide.streaming.timeouts import start_session_timers
from clicktide.streaming.window_counts import start_burst_alerts, start_window_count

CORE_JOBS = {
    "running_count_job": start_running_count,
    "minute_count_job": start_window_count,
    "click_burst_alert_job": start_burst_alerts,
    "session_timeout_job": start_session_timers,
}


def get_job_output_path(log_dir: str, job_name: str) -> str:
    """Return a job's partition path under the shared log directory."""
    return join_path(log_dir, f"job_name={job_name}")


def derive_job_config(shared: StreamJob, job_name: str) -> StreamJob:
    """Return a copy of the shared config with job-specific output and checkpoint paths."""
    output = get_job_output_path(shared.output, job_name)
    checkpoint = join_path(shared.checkpoint, job_name)
    return replace(shared, output=output, checkpoint=checkpoint)


def start_core_jobs(
    spark: SparkSession,
    shared: StreamJob,
    names: Iterable[str] = CORE_JOBS,
    count_window_ms: int = COUNT_WINDOW_MS,
    rule: BurstRule = BURST_RULE,
    gap_ms: int = SESSION_GAP_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
    wait_for_partitions: Sequence[int] = (),
) -> dict[str, StreamingQuery]:
    """Start the selected core jobs as concurrent queries, each with its own parameters."""
    watermark_kwargs = {
        "delay_ms": delay_ms,
        "wait_for_partitions": wait_for_partitions,
    }
    job_kwargs = {
        "running_count_job": {},
        "minute_count_job": {"window_ms": count_window_ms, **watermark_kwargs},
        "click_burst_alert_job": {"rule": rule, **watermark_kwargs},
        "session_timeout_job": {"gap_ms": gap_ms, **watermark_kwargs},
    }
    jobs = {name: partial(CORE_JOBS[name], **job_kwargs[name]) for name in names}
    return start_jobs(spark, shared, jobs)


def start_jobs(
    spark: SparkSession,
    shared: StreamJob,
    jobs: Mapping[str, Callable[..., StreamingQuery]],
) -> dict[str, StreamingQuery]:
    """Start named jobs on one topic.

    Each job has its own offsets and checkpoint, so it can be stopped and restarted independently.
    If any job fails to start, those already started are stopped.
    """
    queries = {}
    with ExitStack() as cleanup_stack:
        for name, start_job in jobs.items():
            queries[name] = start_job(spark, derive_job_config(shared, name))
            cleanup_stack.callback(queries[name].stop)
        cleanup_stack.pop_all()
    return queries


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the logs of all core jobs as ``job_name`` and ``message`` columns."""
    logs = [
        read_output(spark, get_job_output_path(log_dir, name), "message string").select(
            F.lit(name).alias("job_name"), "message"
        )
        for name in CORE_JOBS
    ]
    return reduce(lambda acc, df: acc.union(df), logs)


def count_log_messages(spark: SparkSession, log_dir: str) -> DataFrame:
    """Count the occurrences of each log message per job."""
    messages = read_log(spark, log_dir)
    return messages.groupBy("job_name", "message").agg(F.count("*").alias("line_count"))
