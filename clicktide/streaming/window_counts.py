"""Windowed event counts and burst alerts with a per-record watermark.

An event is excluded from a window if an earlier record, of any user or type, already closed it.
Each window is emitted once, when it closes. Results are independent of micro-batch boundaries, and
invalid records never advance the watermark. With ``wait_for_partitions``, the watermark tracks the
slowest listed topic partition, so a stalled partition delays output instead of losing its events.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.events import has_time, is_click
from clicktide.functions.messages import burst_alert_message, window_count_message
from clicktide.functions.time import floor_ms
from clicktide.operators import lateness
from clicktide.operators.counts import sum_sliding_windows, with_window_bounds
from clicktide.schemas import EVENT_FIELDS
from clicktide.settings import (
    ALLOWED_DELAY_MS,
    BURST_RULE,
    COUNT_WINDOW_MS,
    BurstRule,
    require_non_negative,
    require_positive,
)
from clicktide.streaming.batches import (
    MicroBatch,
    read_for_batches,
    start_micro_batches,
)
from clicktide.streaming.runtime import StreamJob


@dataclass(frozen=True)
class WindowCounter:
    """Counts the events marked ``is_counted`` per user and window, across micro-batches."""

    window_ms: int
    slide_ms: int
    delay_ms: int

    def __post_init__(self) -> None:
        require_positive(window_ms=self.window_ms, slide_ms=self.slide_ms)
        require_non_negative(delay_ms=self.delay_ms)

    def advance(
        self, batch: MicroBatch, clocked_df: DataFrame | None = None
    ) -> DataFrame:
        """Save open windows as state and return the ``count`` of windows closed by this batch.

        ``clocked_df`` holds the batch's events with the event-time clock (``clock_ms``) at arrival.
        If omitted, an event is late only for windows closed by an earlier batch.
        """
        # No event can be late for a window still open after the batch, so its clock is not needed.
        unclocked_df = batch.events.withColumn("clock_ms", F.lit(None).cast("bigint"))
        before = F.lit(batch.clock.before)
        after = F.lit(batch.clock.after)
        batch.carry(
            "open_panes",
            self._in_panes(batch, unclocked_df)
            .where(~self._is_closed("pane_ms", after))
            .groupBy("user_id", "pane_ms", "clock_ms")
            .agg(F.sum("events").alias("events")),
        )
        counts = sum_sliding_windows(
            self._in_panes(batch, unclocked_df if clocked_df is None else clocked_df),
            "pane_ms",
            self.window_ms,
            self.slide_ms,
            count=lambda start_ms: F.when(
                ~self._is_closed(start_ms, "clock_ms"), F.col("events")
            ),
        )
        start_ms = F.col("window_start_ms")
        return counts.where(
            self._is_closed(start_ms, after) & ~self._is_closed(start_ms, before)
        )

    def _is_closed(self, start_ms: Column | str, clock_ms: Column | str) -> Column:
        return lateness.is_closed(start_ms, clock_ms, self.window_ms + self.delay_ms)

    def _in_panes(self, batch: MicroBatch, events: DataFrame) -> DataFrame:
        panes_df = events.where("is_counted").select(
            "user_id",
            floor_ms("event_time_ms", self.slide_ms).alias("pane_ms"),
            "clock_ms",
            F.lit(1).cast("bigint").alias("events"),
        )
        return batch.with_carried("open_panes", panes_df)


def start_window_count(
    spark: SparkSession,
    job: StreamJob,
    window_ms: int = COUNT_WINDOW_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
    wait_for_partitions: Sequence[int] = (),
) -> StreamingQuery:
    """Append each user's event count per tumbling event-time window."""

    def format_counts(closed_df: DataFrame) -> DataFrame:
        df = with_window_bounds(
            closed_df, window_ms, F.col("count").alias("event_count")
        )
        return df.withColumn("message", window_count_message())

    counter = WindowCounter(window_ms, window_ms, delay_ms)
    return _start_window_count_stream(
        spark, job, counter, F.lit(True), wait_for_partitions, format_counts
    )


def start_burst_alerts(
    spark: SparkSession,
    job: StreamJob,
    rule: BurstRule = BURST_RULE,
    delay_ms: int = ALLOWED_DELAY_MS,
    wait_for_partitions: Sequence[int] = (),
) -> StreamingQuery:
    """Append an alert for each sliding window in which a user's clicks exceed the threshold."""

    def build_alerts(closed_df: DataFrame) -> DataFrame:
        flagged_df = closed_df.where(F.col("count") > rule.threshold)
        df = with_window_bounds(
            flagged_df, rule.window_ms, F.col("count").alias("click_count")
        )
        return df.withColumn("message", burst_alert_message(rule.window_ms))

    counter = WindowCounter(rule.window_ms, rule.slide_ms, delay_ms)
    return _start_window_count_stream(
        spark, job, counter, is_click(), wait_for_partitions, build_alerts
    )


def start_retry_free_alerts(
    spark: SparkSession,
    job: StreamJob,
    rule: BurstRule = BURST_RULE,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> StreamingQuery:
    """Append burst alerts after deduplicating retried clicks.

    A click stays in state until its last window closes, and counts in all of its open windows.
    This job's watermark advances only after each micro-batch, so nothing within a backlog is late.
    """
    require_non_negative(delay_ms=delay_ms)

    def is_closed(start_ms: Column | str, clock_ms: int | None) -> Column:
        return lateness.is_closed(start_ms, F.lit(clock_ms), rule.window_ms + delay_ms)

    def process_batch(batch: MicroBatch) -> None:
        before = batch.clock.before
        after = batch.clock.after
        new_clicks = batch.events.where(is_click() & has_time()).select(*EVENT_FIELDS)
        clicks = batch.cache(batch.with_carried("clicks", new_clicks).distinct())
        counts = sum_sliding_windows(
            clicks,
            "event_time_ms",
            rule.window_ms,
            rule.slide_ms,
            click_count=lambda _: F.lit(1),
        )
        newly_closed = is_closed("window_start_ms", after) & ~is_closed(
            "window_start_ms", before
        )
        flagged_df = counts.where(
            newly_closed & (F.col("click_count") > rule.threshold)
        )
        batch.emit(with_window_bounds(flagged_df, rule.window_ms, "click_count"))
        last_window_start = floor_ms("event_time_ms", rule.slide_ms)
        batch.carry("clicks", clicks.where(~is_closed(last_window_start, after)))

    records = read_for_batches(spark, job, EVENT_FIELDS)
    return start_micro_batches(
        records, job, process_batch, lateness.clock_time_columns()
    )


def _start_window_count_stream(
    spark: SparkSession,
    job: StreamJob,
    counter: WindowCounter,
    is_counted: Column,
    partitions: Sequence[int],
    build_output: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    offsets_ms = lateness.window_close_offsets(
        counter.window_ms, counter.slide_ms, counter.delay_ms
    )

    def process_batch(batch: MicroBatch) -> None:
        events, size = batch.events, batch.size
        if partitions:
            clocked_df = lateness.build_clocked_timeline(
                events, partitions, batch.clock.starts, size
            ).rows
        else:
            clocked_df = lateness.with_coarse_clock(
                events, counter.slide_ms, offsets_ms, size
            )
        batch.emit(build_output(counter.advance(batch, clocked_df)))

    columns = ["user_id", "event_time_ms", is_counted.alias("is_counted")]
    records = read_for_batches(spark, job, columns)
    time_cols = lateness.clock_time_columns(partitions)
    return start_micro_batches(
        records, job, process_batch, time_cols, in_order=True, numbered=False
    )
