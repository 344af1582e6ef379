"""Streaming session timeouts based on arrival-order timers, event time or wall-clock time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.events import has_time, has_user, is_click
from clicktide.functions.messages import session_message
from clicktide.functions.time import add_ms
from clicktide.operators import sessions, timers
from clicktide.operators.lateness import (
    build_clocked_timeline,
    clock_time_columns,
    is_closed,
)
from clicktide.settings import (
    ALLOWED_DELAY_MS,
    SESSION_GAP_MS,
    require_non_negative,
    require_positive,
)
from clicktide.streaming.batches import (
    MicroBatch,
    read_for_batches,
    read_progress,
    start_micro_batches,
)
from clicktide.streaming.progress import Progress
from clicktide.streaming.runtime import StreamJob
from clicktide.streaming.watermarked import (
    group_by_session,
    start_watermarked_stream,
    with_watermark,
)


def start_session_timers(
    spark: SparkSession,
    job: StreamJob,
    gap_ms: int = SESSION_GAP_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
    wait_for_partitions: Sequence[int] = (),
) -> StreamingQuery:
    """Append every event, plus a timeout row whenever a user's inactivity timer fires.

    Timers are evaluated per record, as defined in :mod:`clicktide.operators.timers`. The state
    holds the clock and the event that set each pending timer, so a user is evicted when their
    timer fires. With ``wait_for_partitions``, the clock tracks the slowest of those partitions.
    """
    require_positive(gap_ms=gap_ms)
    require_non_negative(delay_ms=delay_ms)

    def process_timers(batch: MicroBatch) -> None:
        clock = batch.clock
        events = batch.events.select(*timers.TIMER_INPUT_COLUMNS, "topic_partition")
        timeline = build_clocked_timeline(
            events, wait_for_partitions, clock.starts, batch.size
        )
        arrivals = (
            timers.with_adjacent_arrivals(timeline.drop("topic_partition"))
            .where(timers.may_fire(gap_ms, delay_ms))
            .withColumn("is_new", F.lit(True))
        )
        candidates = batch.with_carried("timers", batch.cache(arrivals))
        order_cols = ["is_new", "arrival_seq"]
        resolved = timers.resolve_timers(
            candidates, clock.after, gap_ms, delay_ms, order_cols
        )
        entries = timers.build_session_log(
            batch.events, resolved.where(F.col("outcome") == timers.FIRED)
        )
        batch.emit(entries.withColumn("message", session_message()))
        pending = resolved.where(F.col("outcome") == timers.PENDING).select(
            *candidates.columns
        )
        batch.carry("timers", pending.withColumn("is_new", F.lit(False)))

    records = read_for_batches(spark, job, ["user_id", "event_time_ms"])
    time_cols = clock_time_columns(wait_for_partitions)
    return start_micro_batches(records, job, process_timers, time_cols, in_order=True)


def start_session_timeouts(
    spark: SparkSession,
    job: StreamJob,
    gap_ms: int = SESSION_GAP_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> StreamingQuery:
    """Append each event-time session once the watermark reaches its timeout.

    The watermark starts at 0 and advances at the end of each batch. An event is dropped if the
    watermark has reached its own timeout. Spark's session windows can apply that rule exactly only
    by shuffling every event by user, so this job drops late events first, pre-aggregates the rest
    into time buckets and merges those with the open sessions.
    """
    require_positive(gap_ms=gap_ms)
    require_non_negative(delay_ms=delay_ms)

    def close_sessions(batch: MicroBatch) -> None:
        clock = batch.clock
        clock_before, clock_after = (
            F.lit(max(time or 0, delay_ms)) for time in (clock.before, clock.after)
        )
        on_time_events = batch.events.where(
            ~is_closed("event_time_ms", clock_before, gap_ms + delay_ms)
        )
        is_timed_out = is_closed("session_end_ms", clock_after, gap_ms + delay_ms)
        batch.emit(
            _close_sessions(batch, on_time_events, gap_ms, is_timed_out).drop(
                "session_end_ms"
            )
        )

    records = read_for_batches(spark, job, ["user_id", "event_time_ms"])
    return start_micro_batches(records, job, close_sessions, clock_time_columns())


def start_closed_sessions(
    spark: SparkSession,
    job: StreamJob,
    gap_ms: int = SESSION_GAP_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> StreamingQuery:
    """Append each closed session with its clicks and exit page, using Spark's session windows."""

    def aggregate_sessions(events: DataFrame) -> DataFrame:
        aggregated = group_by_session(
            with_watermark(events.where(has_time()), delay_ms), gap_ms
        ).agg(
            F.count("*").alias("event_count"),
            # Use sum: a second count would get a duplicate state field name and be unreadable.
            F.sum(is_click().cast("int")).alias("click_count"),
            F.max(F.struct("event_time_ms", "arrival_seq", "page_id")).alias(
                "last_event"
            ),
        )
        return _to_session_rows(aggregated)

    return start_watermarked_stream(
        spark, job, ["event_type", "page_id"], aggregate_sessions
    )


def read_open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the open sessions from the state store of a :func:`start_closed_sessions` job."""
    state = spark.read.format("statestore").load(checkpoint).select("value.*")
    column_renames = {"count": "event_count", "sum": "click_count", "max": "last_event"}
    return _to_session_rows(state.withColumnsRenamed(column_renames))


def start_idle_timeouts(
    spark: SparkSession,
    job: StreamJob,
    gap_ms: int = SESSION_GAP_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> StreamingQuery:
    """Append each event-time session when it times out, even if the topic is idle.

    While events arrive, the watermark closes sessions. Event time stalls on an idle topic, so all
    open sessions are closed after ``gap_ms`` of wall-clock inactivity; ``closed_by`` records which
    case applied. No events are dropped: one that arrives after its session closed starts a new one.

    One heartbeat row per trigger keeps micro-batches running. Batch timestamps are checkpointed,
    so replaying a batch is deterministic.
    """
    require_positive(gap_ms=gap_ms)
    require_non_negative(delay_ms=delay_ms)
    if job.trigger_ms is None:
        raise ValueError(
            "wall-clock timeouts need a job that keeps running; set trigger_ms"
        )

    def close_sessions(batch: MicroBatch) -> None:
        is_event_time_timeout = is_closed(
            "session_end_ms", F.lit(batch.clock.ends[0]), gap_ms + delay_ms
        )
        is_timed_out = is_event_time_timeout | _is_idle(batch.after, gap_ms)
        closed_sessions = _close_sessions(batch, batch.events, gap_ms, is_timed_out)
        closed_by = F.when(is_event_time_timeout, "event_time").otherwise("wall_clock")
        batch.emit(
            closed_sessions.withColumn("closed_by", closed_by).drop("session_end_ms")
        )

    heartbeat = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    records = (
        read_for_batches(spark, job, ["user_id", "event_time_ms"])
        .unionByName(heartbeat.load().select(), allowMissingColumns=True)
        .withColumn("now_ms", F.unix_millis(F.current_timestamp()))
    )
    time_cols = [
        F.col("event_time_ms"),
        F.when(has_user(), F.col("now_ms")),
        F.col("now_ms"),
    ]
    return start_micro_batches(records, job, close_sessions, time_cols)


def run_until_idle(
    spark: SparkSession, job: StreamJob, gap_ms: int = SESSION_GAP_MS
) -> None:
    """Run :func:`start_idle_timeouts` until the wall-clock timeout has closed all sessions."""
    query = start_idle_timeouts(spark, job, gap_ms)
    try:
        while not query.awaitTermination(0.1):
            last_progress = query.lastProgress
            has_run = last_progress is not None and last_progress.numInputRows > 0
            if has_run and _is_idle(
                read_progress(spark, job, last_progress.batchId), gap_ms
            ):
                return
    finally:
        query.stop()


def _is_idle(progress: Progress, gap_ms: int) -> bool:
    _, last_activity_ms, now_ms = progress.latest_times
    return last_activity_ms is None or now_ms - last_activity_ms >= gap_ms


def _close_sessions(
    batch: MicroBatch, events: DataFrame, gap_ms: int, is_timed_out: Column
) -> DataFrame:
    """Merge events into open sessions. Return timed-out sessions and keep the rest in state."""
    buckets = sessions.aggregate_time_spans(
        events, [sessions.time_bucket_start(gap_ms)]
    ).drop("cell_ms")
    spans = batch.with_carried("open_sessions", buckets)
    merged = batch.cache(sessions.merge_spans(sessions.sessionize_spans(spans, gap_ms)))
    column_renames = {"session_start_ms": "first_ms", "session_end_ms": "last_ms"}
    batch.carry(
        "open_sessions", merged.where(~is_timed_out).withColumnsRenamed(column_renames)
    )
    timeout_ms = add_ms("session_end_ms", gap_ms).alias("timeout_ms")
    columns = [*sessions.SESSION_KEY, "session_end_ms", timeout_ms, "event_count"]
    return merged.where(is_timed_out).select(*columns)


def _to_session_rows(aggregated: DataFrame) -> DataFrame:
    return aggregated.select(
        "user_id",
        F.unix_millis("session_window.start").alias("session_start_ms"),
        F.unix_millis("session_window.end").alias("timeout_ms"),
        "event_count",
        "click_count",
        F.col("last_event.page_id").alias("exit_page_id"),
    )
