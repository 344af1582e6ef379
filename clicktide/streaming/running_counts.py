"""Streaming jobs that emit a per-user running count for every event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.messages import running_count_message
from clicktide.operators.joins import broadcast_if_small
from clicktide.operators.timeline import (
    Timeline,
    lead_scan,
    preceding_max_scan,
    lag_scan,
    running_sum_scan,
)
from clicktide.settings import MINUTE_MS, require_non_negative
from clicktide.sources.topics import open_topic, record_offset, stream_files
from clicktide.storage import files
from clicktide.storage.keyed_table import KeyedTable
from clicktide.streaming.batches import (
    MicroBatch,
    read_for_batches,
    start_micro_batches,
    with_stateful_results,
)
from clicktide.streaming.runtime import StreamJob

_MICROS_PER_MS = 1_000


def start_running_count(
    spark: SparkSession, job: StreamJob, history: DataFrame | None = None
) -> StreamingQuery:
    """Append one row per event with its user's running count in arrival order.

    Counts are seeded with each user's event count in ``history``. It is read only on the first
    start, but must be passed on every restart from the same checkpoint.
    """
    output_cols = [
        "arrival_seq",
        "user_id",
        "event_count",
        running_count_message().alias("message"),
    ]
    return _start_running_count_stream(
        read_for_batches(spark, job, ["user_id"]), job, output_cols, history
    )


def start_offset_count(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Append running counts with each record's broker offset and its derived arrival order."""
    if open_topic(job.source).has_total_order:
        raise ValueError("only the records of a broker have offsets")
    broker_cols = ["topic_partition", "record_offset", "broker_time_ms"]
    output_cols = [
        *broker_cols,
        "user_id",
        F.col("arrival_seq").alias("arrival_order"),
        "event_count",
    ]
    return _start_running_count_stream(
        read_for_batches(spark, job, ["user_id", record_offset()]), job, output_cols
    )


def expiring_counts_table(
    spark: SparkSession, job: StreamJob, sweep_after: int = 50
) -> KeyedTable:
    """Open the :func:`start_expiring_count` state: each recent user's last event and count."""
    state_dir = files.join_path(job.checkpoint, "counts")
    return KeyedTable(spark, state_dir, ["user_id"], compact_after=sweep_after)


def start_expiring_count(
    spark: SparkSession,
    job: StreamJob,
    idle_ms: int = 30 * MINUTE_MS,
    sweep_after: int = 50,
) -> StreamingQuery:
    """Append running counts that reset after more than ``idle_ms`` of inactivity.

    Inactivity is measured on ``received_at``, so replays are deterministic. A batch sorts and
    writes state only for the users it contains. Every ``sweep_after`` batches, users that have
    expired relative to the slowest partition's clock are evicted. An event older than that clock
    whose user has no state may have lost its count to eviction, so it is also written to the
    job's ``_untimely`` directory.
    """
    require_non_negative(idle_ms=idle_ms)
    received_us = F.col("received_us")
    idle_us = idle_ms * _MICROS_PER_MS
    state = expiring_counts_table(spark, job, sweep_after)
    event_cols = ["user_id", "arrival_seq", "received_us"]

    def count_events(batch: MicroBatch) -> None:
        rows = batch.events.selectExpr(*event_cols, "1L AS weight", "true AS is_new")
        if batch.number > 0:
            # Represent each user's stored state as one earlier event weighted by their count.
            users = broadcast_if_small(
                batch.cache(batch.events.select("user_id").distinct())
            )
            prior_state = state.read(only=users, before=batch.number).withColumn(
                "is_new", F.lit(False)
            )
            rows = batch.cache(rows.unionByName(prior_state))
        is_expired = received_us - F.col("previous_us") > idle_us
        counts = batch.cache(
            Timeline.of(rows, ["user_id"], ["is_new", "arrival_seq"], batch.size)
            .scan(
                total=running_sum_scan("weight"),
                previous_us=lag_scan(received_us),
                next_seq=lead_scan("arrival_seq"),
            )
            .with_column("forgotten_here", F.when(is_expired, F.col("total") - 1))
            .stored(batch.cache)
            .scan(forgotten_before=preceding_max_scan("forgotten_here"))
            .rows.withColumn(
                "event_count",
                F.col("total")
                - F.coalesce("forgotten_here", "forgotten_before", F.lit(0)),
            )
        )
        new_events = counts.where("is_new")
        batch.emit(new_events.select("arrival_seq", "user_id", "event_count"))
        if batch.before.settled_time is not None:
            is_possibly_evicted = F.col("previous_us").isNull() & (
                received_us < batch.before.settled_time
            )
            batch.set_aside(
                new_events.where(is_possibly_evicted).select(*event_cols), job.untimely
            )
        state.upsert(
            new_events.where(F.col("next_seq").isNull()).selectExpr(
                *event_cols, "event_count AS weight"
            ),
            version=batch.number,
            retain=F.lit(batch.after.settled_time) - received_us <= idle_us,
        )

    columns = ["user_id", F.unix_micros("received_at").alias("received_us")]
    records = read_for_batches(spark, job, columns)
    return start_micro_batches(records, job, count_events, [received_us], in_order=True)


def _start_running_count_stream(
    records: DataFrame,
    job: StreamJob,
    output_cols: Sequence[Column | str],
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Compute each event's running ``event_count`` and append its ``output_cols``.

    Totals never expire, so they are kept in Spark's state store as a streaming sum, which is
    partially aggregated before the shuffle and updates only the users in a batch. Each batch
    receives its events with those users' updated totals and derives the running counts by
    counting back from each total.
    """

    def aggregate_totals(events: DataFrame) -> DataFrame:
        increments = events.select("user_id", F.lit(1).alias("count"))
        if history is not None:
            increments = increments.unionByName(_read_initial_counts(history, job))
        return increments.groupBy("user_id").agg(F.sum("count").alias("total"))

    def emit_running_counts(batch: MicroBatch) -> None:
        # Sort each user's total first, followed by their events in reverse arrival order.
        rows = batch.events.unionByName(
            batch.results, allowMissingColumns=True
        ).withColumns(
            {
                "is_event": F.col("total").isNull(),
                "countdown": F.coalesce(F.lit(-1) - F.col("arrival_seq"), F.lit(0)),
            }
        )
        batch.emit(
            Timeline.of(rows, ["user_id"], ["is_event", "countdown"], batch.size)
            .scan(remaining=running_sum_scan(F.coalesce("total", F.lit(-1))))
            .rows.where("is_event")
            .withColumn("event_count", F.col("remaining") + 1)
            .select(*output_cols)
        )

    records_with_totals = with_stateful_results(
        records, job, aggregate_totals, keep=F.lit(True)
    )
    return start_micro_batches(
        records_with_totals,
        job,
        emit_running_counts,
        in_order=True,
        output_mode="update",
    )


def _read_initial_counts(history: DataFrame, job: StreamJob) -> DataFrame:
    """Return per-user ``history`` counts as a file stream, consumed only once per checkpoint."""
    counts_dir = files.join_path(job.checkpoint, "starting_counts")
    written_path = files.write_once(
        history.groupBy("user_id").count().dropna(), counts_dir
    )
    return stream_files(
        history.sparkSession, written_path, "user_id string, count bigint"
    )
