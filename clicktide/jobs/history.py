"""Replay the archive through the streaming jobs to reproduce what they would have emitted."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.jobs.publish import publish_events
from clicktide.settings import require_positive
from clicktide.sources.topics import FolderTopic
from clicktide.storage.ordered_files import batch_reader_options
from clicktide.streaming import message_log
from clicktide.streaming.batches import read_output
from clicktide.streaming.runtime import StreamJob, await_termination


def replay_history(
    archive: DataFrame, topic: str, output: str, checkpoint: str, batches: int = 3
) -> None:
    """Publish the archive to a folder topic and run the four core jobs over it in micro-batches.

    Rerun with the same paths to resume. Increasing ``batches`` reduces peak memory usage without
    changing the output.
    """
    require_positive(batches=batches)
    spark = archive.sparkSession
    writer_options = {"maxRecordsPerFile": str(archive.count() // batches + 1)}
    publish_events(archive, FolderTopic(topic, writer_options), delivery="history")
    source = FolderTopic(topic, batch_reader_options(spark, topic, batches))
    job_config = StreamJob(source, output, checkpoint, trigger_ms=None)
    await_termination(*message_log.start_core_jobs(spark, job_config).values())


def summarize_users(spark: SparkSession, output: str) -> DataFrame:
    """Count each user's events, closed windows, alerts and timeouts from the core jobs' output."""

    def read_job_metrics(job_name: str, *metric_exprs: str) -> DataFrame:
        job_output = read_output(
            spark, message_log.get_job_output_path(output, job_name)
        )
        return job_output.selectExpr("user_id", *metric_exprs)

    job_metrics = [
        read_job_metrics("running_count_job", "event_count AS running_count"),
        read_job_metrics("minute_count_job", "event_count AS in_window"),
        read_job_metrics("click_burst_alert_job", "true AS is_alert"),
        read_job_metrics("session_timeout_job", "kind = 'timeout' AS is_timeout").where(
            "is_timeout"
        ),
    ]
    all_metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), job_metrics
    )
    return all_metrics.groupBy("user_id").agg(
        F.zeroifnull(F.max("running_count")).alias("event_count"),
        F.count("in_window").alias("window_count"),
        F.zeroifnull(F.sum("in_window")).alias("windowed_events"),
        F.count_if("is_alert").alias("alert_count"),
        F.count_if("is_timeout").alias("timeout_count"),
    )
