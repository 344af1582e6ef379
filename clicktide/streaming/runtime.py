"""Shared streaming runtime: job config, topic reading and decoding, and query lifecycle."""

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktide.functions.codec import REJECT_REASONS
from clicktide.functions.time import format_interval
from clicktide.operators.decoding import decode_records
from clicktide.settings import SECOND_MS
from clicktide.sources.topics import Topic, open_topic
from clicktide.storage import files
from clicktide.storage.workspace import is_local_mode

log = logging.getLogger(__name__)

# Name of the observed metric that counts rejected records by reason in each progress report.
REJECTED_METRIC = "rejected_records"

# Executors may not all be up when a job starts, so use at least Spark's default on a cluster.
_MIN_CLUSTER_STATE_PARTITIONS = 200

# Defaults applied when a job starts, unless already set on the session.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle to avoid sending all events for a hot key to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Let AQE coalesce the partitions of a small cached batch, producing fewer output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# On the local file system, the default manager spawns several subprocesses for every rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's source, output path, checkpoint path and runtime options.

    The job runs a micro-batch and checkpoints every ``trigger_ms``; with ``None`` it processes all
    available data and stops. Invalid records are skipped and reported, but with ``strict`` a
    malformed record fails the job before its micro-batch is written. ``state_partitions`` defaults
    to the session's shuffle partitions and is fixed in the checkpoint on the first start.
    """

    source: Topic | str
    output: str
    checkpoint: str
    trigger_ms: int | None = 5 * SECOND_MS
    strict: bool = False
    state_partitions: int | None = None

    @property
    def quarantine(self) -> str:
        """The directory for invalid records, hidden from readers of the output."""
        return files.join_path(self.output, "_rejected")

    @property
    def untimely(self) -> str:
        """The directory for valid events flagged for late or out-of-range timestamps."""
        return files.join_path(self.output, "_untimely")


def read_records(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the job's topic as a stream of decoded records, including invalid ones."""
    decoded = decode_records(open_topic(job.source).read_stream(spark), job.strict)
    counts = [
        F.count(F.when(F.col("reason") == reason, 1)).alias(reason)
        for reason in REJECT_REASONS
    ]
    return decoded.observe(REJECTED_METRIC, *counts)


def state_partitions(spark: SparkSession, requested: int | None = None) -> int:
    """Return a new stream's state partition count, preferring the job or session setting."""
    if configured := requested or spark.conf.get("spark.sql.shuffle.partitions", None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_mode(spark) else max(cores, _MIN_CLUSTER_STATE_PARTITIONS)


def start(
    spark: SparkSession, writer: DataStreamWriter, job: StreamJob
) -> StreamingQuery:
    """Start or resume a streaming query with the job's checkpoint and trigger."""
    if files.list_names(spark, job.output) and not files.exists(
        spark, files.join_path(job.checkpoint, "offsets")
    ):
        # Batch IDs would restart from zero and collide with those already written.
        raise ValueError(
            f"{job.output} holds output that {job.checkpoint} knows nothing about"
        )
    return start_writer(
        spark, writer, job.checkpoint, job.trigger_ms, job.state_partitions
    )


def start_writer(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_ms: int | None,
    num_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query with the shared Spark settings."""
    if trigger_ms is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(trigger_ms))
    defaults = dict(_STREAM_SETTINGS)
    if files.is_local(spark, checkpoint):
        defaults |= _LOCAL_CHECKPOINT_SETTINGS
    overrides = {
        "spark.sql.shuffle.partitions": str(state_partitions(spark, num_partitions))
    }
    with with_default_conf(spark, defaults), _override_conf(spark, overrides):
        return writer.option("checkpointLocation", checkpoint).start()


def start_append_stream(
    df: DataFrame, job: StreamJob, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to the job's output directory as Parquet, with exactly-once semantics."""
    writer = df.writeStream.format("parquet").partitionBy(*partition_by)
    return start(df.sparkSession, writer.option("path", job.output), job)


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if rejected_counts := get_rejected_counts(query):
            log.warning(
                "Stream %s skipped invalid records: %s", query.id, dict(rejected_counts)
            )


def stop_when_caught_up(*queries: StreamingQuery) -> None:
    """Let queries with a processing-time trigger process all available data, then stop them."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def get_rejected_counts(query: StreamingQuery) -> Counter:
    """Return rejected record counts by reason for the query's recent micro-batches."""
    metrics = [
        progress.observedMetrics.get(REJECTED_METRIC)
        for progress in query.recentProgress
    ]
    return sum((Counter(metric.asDict()) for metric in metrics if metric), Counter())


def with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply defaults for unset session configs, so a starting query inherits them."""
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return _override_conf(spark, missing_conf)


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
