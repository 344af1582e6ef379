"""Streaming jobs that apply batch operators to each micro-batch.

Spark's watermark advances only between micro-batches, so the rows it drops depend on batch
boundaries, and its per-key state routes all events of a hot key through one task. Jobs that need
exact per-record semantics run the skew-safe batch operators in ``foreachBatch`` instead, and pass
pending state to the next batch as a Parquet table in the checkpoint folder.

Batch *n* reads only the state saved by batch *n - 1* and writes only to folders with its own batch
ID. A replay after a failure therefore produces the same rows and writes only the missing output.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide import schemas
from clicktide.functions.time import received_ms
from clicktide.operators.decoding import REJECT_COLUMNS, is_valid
from clicktide.operators.timeline import (
    Timeline,
    build_arrival_timeline,
    preceding_max_scan,
    running_sum_scan,
)
from clicktide.sources.topics import decode_offset, open_topic, record_offset
from clicktide.storage import files
from clicktide.streaming.progress import EventTimeClock, Progress
from clicktide.streaming.runtime import StreamJob, read_records, start, state_partitions

log = logging.getLogger(__name__)

_PROGRESS_FOLDER = "progress"
_PROGRESS_FILE = "progress.json"


@dataclass(frozen=True)
class MicroBatch:
    """The valid events of one micro-batch, with helpers to write output and persist state."""

    events: DataFrame
    # Results from :func:`with_stateful_results`, if the job uses it.
    results: DataFrame | None
    number: int
    job: StreamJob
    before: Progress
    after: Progress
    own_folders: files.OwnedFolderRegistry
    cleanup: ExitStack

    @property
    def size(self) -> int:
        """The number of events in this batch."""
        return self.after.event_count - self.before.event_count

    @property
    def clock(self) -> EventTimeClock:
        """The latest values of the job's tracked time columns, before and after this batch."""
        return EventTimeClock(self.before.latest_times, self.after.latest_times)

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the batch ends."""
        self.cleanup.callback(df.unpersist)
        return df.persist()

    def write(self, df: DataFrame, folder: str, keep_empty: bool = True) -> None:
        """Write ``df`` in a background thread. The batch waits for the write before it ends."""
        write_fn = inheritable_thread_target(df.sparkSession)(files.write_once)
        pool = self.cleanup.enter_context(ThreadPoolExecutor(1))
        self.cleanup.callback(pool.submit(write_fn, df, folder, keep_empty).result)

    def emit(self, df: DataFrame) -> None:
        """Append ``df`` to the job's output. Empty output is kept only for the first batch."""
        self.write(
            df, batch_folder(self.job.output, self.number), keep_empty=self.number == 0
        )

    def set_aside(self, df: DataFrame, folder: str) -> None:
        """Write records that need manual review and log a warning if there are any."""
        if files.write_once(df, batch_folder(folder, self.number), keep_empty=False):
            log.warning("Batch %d set records aside in %s", self.number, folder)

    def with_carried(self, state_name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the previous batch's named state, which must have the same schema."""
        if self.number == 0:
            return df
        spark = df.sparkSession
        (state_path,) = files.list_completed(
            spark, state_folder(self.job, state_name, self.number - 1)
        )
        return df.unionByName(spark.read.schema(df.schema).parquet(state_path))

    def carry(self, state_name: str, df: DataFrame) -> None:
        """Save ``df`` as the named state for the next batch. Rows not in ``df`` are evicted."""
        self.write(df, self.new_state_folder(state_name))

    def new_state_folder(self, state_name: str) -> str:
        """Return this batch's folder for the named state and clean up obsolete state."""
        # The previous batch is committed, so no replay can need the state that it started from.
        self.own_folders.discard(state_folder(self.job, state_name, self.number - 2))
        return self.own_folders.claim(state_folder(self.job, state_name, self.number))


def read_for_batches(
    spark: SparkSession, job: StreamJob, columns: Sequence[Column | str]
) -> DataFrame:
    """Stream topic positions and the given columns, with invalid records in a ``rejected`` struct.

    Spark cannot prune columns across ``foreachBatch``, so each job lists the columns it needs.
    """
    if not open_topic(job.source).has_total_order:
        columns = [*columns, received_ms().alias("broker_time_ms")]
    rejected = F.when(~is_valid(), F.struct(*REJECT_COLUMNS)).alias("rejected")
    return read_records(spark, job).select(
        "arrival_seq", "topic_partition", *columns, rejected
    )


def with_stateful_results(
    records: DataFrame,
    job: StreamJob,
    transform: Callable[[DataFrame], DataFrame],
    keep: Column,
) -> DataFrame:
    """Apply a stateful ``transform`` to the events and emit its results in the same micro-batches.

    The output also includes invalid records and the events that match ``keep``. Both branches reuse
    one shuffle of the decoded columns, so the topic is read and decoded once. Observing all columns
    stops the optimizer from pushing each branch's filters below the shuffle, which would break reuse.
    """
    num_partitions = state_partitions(records.sparkSession, job.state_partitions)
    shuffled_df = records.repartitionById(
        num_partitions, F.spark_partition_id()
    ).observe(
        "decoded_values", *[F.count(name).alias(name) for name in records.columns]
    )
    results = transform(shuffled_df.where(_is_event())).select(
        F.struct("*").alias("result")
    )
    # Re-alias the columns, or this branch would keep a source projection that the other lacks.
    passthrough_df = shuffled_df.where(~_is_event() | keep).toDF(*records.columns)
    return passthrough_df.unionByName(results, allowMissingColumns=True)


def start_micro_batches(
    records: DataFrame,
    job: StreamJob,
    process: Callable[[MicroBatch], None],
    time_columns: Sequence[Column] = (),
    in_order: bool = False,
    output_mode: str = "append",
    numbered: bool = True,
) -> StreamingQuery:
    """Start a query that quarantines invalid records and passes each micro-batch to ``process``.

    The batch clock tracks the maximum of each of the ``time_columns``, ignoring invalid records.
    With ``in_order``, the job fails on a record that precedes one already processed, and
    ``arrival_seq`` gives a total order across partitions even if the topic has none. Set
    ``numbered`` to false to save a sort if the sequence need not continue across batches.
    """
    registry = files.OwnedFolderRegistry(records.sparkSession)
    must_interleave = in_order and not open_topic(job.source).has_total_order
    max_times = [
        F.max(F.when(F.col("rejected").isNull(), column)) for column in time_columns
    ]
    agg_exprs = [
        F.count_if(_is_event()).alias("event_count"),
        F.count("rejected").alias("rejected_count"),
        F.min("arrival_seq").alias("first_seq"),
        F.max("arrival_seq").alias("last_seq"),
        F.array(*max_times).alias("times"),
    ]
    if must_interleave and not numbered:
        agg_exprs += [
            F.min("broker_time_ms").alias("from_ms"),
            F.max("broker_time_ms").alias("to_ms"),
        ]

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup:
            if "result" in batch_df.columns:
                batch_df = _materialize_batch(batch_df, job, registry, cleanup)
            else:
                cleanup.callback(batch_df.persist().unpersist)
            partition_stats = (
                batch_df.groupBy("topic_partition").agg(*agg_exprs).collect()
            )
            before = Progress(latest_times=[None] * len(time_columns))
            if batch_id > 0:
                before = read_progress(batch_df.sparkSession, job, batch_id - 1)
            if in_order:
                before.require_order(partition_stats)
            events, results = (
                batch_df.where(_is_event()).drop("rejected", "result"),
                None,
            )
            if "result" in batch_df.columns:
                results = batch_df.where(F.col("result").isNotNull()).select("result.*")
            after = before.advanced(partition_stats)
            batch = MicroBatch(
                events, results, batch_id, job, before, after, registry, cleanup
            )

            if rejected_count := sum(stats.rejected_count for stats in partition_stats):
                rejected_df = batch_df.where(F.col("rejected").isNotNull()).select(
                    "rejected.*"
                )
                batch.write(rejected_df, batch_folder(job.quarantine, batch_id))
                log.info(
                    "Batch %d: %d records go to %s",
                    batch_id,
                    rejected_count,
                    job.quarantine,
                )
            if must_interleave:
                sort_key = None if numbered else _packed_sort_key(partition_stats)
                batch = replace(batch, events=_interleave_partitions(batch, sort_key))
            process(batch)
            progress_path = files.join_path(
                batch.new_state_folder(_PROGRESS_FOLDER), _PROGRESS_FILE
            )
            files.write_text(
                batch_df.sparkSession, progress_path, json.dumps(vars(after))
            )

    writer = records.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    return start(records.sparkSession, writer, job)


def batch_folder(folder: str, batch_id: int | str) -> str:
    """Return the path of a micro-batch's partition under ``folder``."""
    return files.join_path(folder, f"batch_id={batch_id}")


def state_folder(job: StreamJob, state_name: str, batch_id: int) -> str:
    """Return the path where a micro-batch saves the named state for the next batch."""
    return batch_folder(
        files.join_path(job.checkpoint, "carried", state_name), batch_id
    )


def read_progress(spark: SparkSession, job: StreamJob, batch_id: int) -> Progress:
    """Read the progress saved by one of the job's two latest micro-batches."""
    progress_path = files.join_path(
        state_folder(job, _PROGRESS_FOLDER, batch_id), _PROGRESS_FILE
    )
    return Progress(**json.loads(files.read_text(spark, progress_path)))


def read_output(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read the output of all completed micro-batch writes in ``folder``.

    If ``schema`` is given, a folder with no output returns an empty DataFrame.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    if files.exists(spark, files.join_path(folder, "_spark_metadata")):
        return reader.parquet(folder)
    return reader.parquet(*files.list_completed(spark, batch_folder(folder, "*")))


def read_quarantine(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read a job's quarantined raw records with their rejection reasons."""
    return read_output(spark, job.quarantine, f"{schemas.TOPIC_SCHEMA}, reason string")


def _is_event() -> Column:
    return F.col("arrival_seq").isNotNull() & F.col("rejected").isNull()


def _materialize_batch(
    batch_df: DataFrame,
    job: StreamJob,
    registry: files.OwnedFolderRegistry,
    cleanup: ExitStack,
) -> DataFrame:
    """Materialize a stateful micro-batch as Parquet files that are deleted when the batch ends.

    Caching would keep the lineage. Every downstream task would then receive the metrics of all
    state partitions and send them back to the driver, which is quadratic in the partition count.
    """
    folder = registry.claim(
        files.join_path(job.checkpoint, "in_progress", uuid.uuid4().hex)
    )
    cleanup.callback(registry.discard, folder)
    batch_df.write.parquet(folder)
    return batch_df.sparkSession.read.schema(batch_df.schema).parquet(folder)


def _packed_sort_key(partition_stats: Sequence[Row]) -> Column | None:
    """Pack ``turn_ms``, offset and partition into one sort key, if they fit in 63 bits."""
    partition_stats = [stats for stats in partition_stats if stats.event_count]
    times_ms = [
        ts
        for stats in partition_stats
        for ts in (stats.from_ms, stats.to_ms)
        if ts is not None
    ]
    if not times_ms:
        return None
    min_offset = decode_offset(min(stats.first_seq for stats in partition_stats))
    num_offsets = (
        decode_offset(max(stats.last_seq for stats in partition_stats)) - min_offset + 1
    )
    num_partitions = max(stats.topic_partition for stats in partition_stats) + 1
    if (max(times_ms) - min(times_ms) + 2) * num_offsets * num_partitions >= 2**63:
        return None
    relative_ms = F.zeroifnull(F.col("turn_ms") - min(times_ms) + 1)
    time_offset_key = relative_ms * num_offsets + (record_offset() - min_offset)
    return time_offset_key * num_partitions + F.col("topic_partition")


def _interleave_partitions(
    batch: MicroBatch, sort_key: Column | None = None
) -> DataFrame:
    """Reassign ``arrival_seq`` by broker time, preserving offset order within each partition.

    Events are ordered by the running maximum of their partition's broker time, and numbering
    continues from the previous batch. An equivalent ``sort_key``, if given, replaces the numbering.
    """
    timestamped_df = (
        build_arrival_timeline(batch.events, "topic_partition", row_count=batch.size)
        .scan(earlier_ms=preceding_max_scan("broker_time_ms"))
        .rows.withColumn("turn_ms", F.greatest("earlier_ms", "broker_time_ms"))
        .drop("earlier_ms")
    )
    if sort_key is not None:
        return batch.cache(
            timestamped_df.withColumn("arrival_seq", sort_key).select(
                *batch.events.columns
            )
        )
    return batch.cache(
        Timeline.of(
            batch.cache(timestamped_df), [], ["turn_ms", "arrival_seq"], batch.size
        )
        .scan(turn=running_sum_scan(F.lit(1)))
        .rows.withColumn("arrival_seq", F.col("turn") + batch.before.event_count)
        .select(*batch.events.columns)
    )
