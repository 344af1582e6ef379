"""Run a streaming job once over the stored topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicktide.sources import tables
from clicktide.sources.topics import Topic
from clicktide.storage.files import join_path
from clicktide.storage.workspace import unique_folder_path
from clicktide.streaming.batches import read_output
from clicktide.streaming.runtime import StreamJob, await_termination


def create_job(
    spark: SparkSession, source: Topic | str, trigger_ms: int | None = None
) -> StreamJob:
    """Create a job with new output and checkpoint paths in the shared folder.

    By default, the job runs once.
    """
    job_path = unique_folder_path(spark, "stream")
    return StreamJob(
        source,
        join_path(job_path, "output"),
        join_path(job_path, "checkpoint"),
        trigger_ms,
    )


def catch_up(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    **job_kwargs
) -> str:
    """Run a streaming job over the entire topic and return its output path."""
    job = create_job(spark, tables.topic_path(data_dir))
    await_termination(start_job(spark, job, **job_kwargs))
    return job.output


def run_append_job(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    **job_kwargs
) -> DataFrame:
    """Run a streaming job over the entire topic and return the appended rows."""
    return read_output(spark, catch_up(spark, data_dir, start_job, **job_kwargs))
