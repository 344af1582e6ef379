"""Streaming jobs that use Spark's built-in windows and watermark.

The watermark starts at 0 and advances at the end of each micro-batch, so events in one backlog
never make each other late. This is the cheaper option when per-record lateness is not required.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.events import has_time
from clicktide.functions.time import fits_timestamp, format_interval
from clicktide.operators.counts import with_window_bounds
from clicktide.operators.enrichment import UNKNOWN_SECTION, with_section
from clicktide.settings import ALLOWED_DELAY_MS, COUNT_WINDOW_MS
from clicktide.streaming.batches import (
    MicroBatch,
    read_for_batches,
    start_micro_batches,
    with_stateful_results,
)
from clicktide.streaming.runtime import StreamJob


def start_watermarked_stream(
    spark: SparkSession,
    job: StreamJob,
    extra_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Apply ``transform`` to the events' user, time and ``extra_cols``, and append the result.

    Invalid records are quarantined with their batch. Events outside Spark's timestamp range, such
    as those a producer stamped in nanoseconds, are excluded and written to ``_untimely``.
    """

    def write_batch(batch: MicroBatch) -> None:
        batch.emit(batch.results)
        if batch.size:
            batch.set_aside(batch.events, job.untimely)

    records = read_for_batches(spark, job, ["user_id", "event_time_ms", *extra_cols])
    records_with_results = with_stateful_results(
        records,
        job,
        lambda events: transform(events.where(fits_timestamp())),
        keep=~fits_timestamp(),
    )
    return start_micro_batches(records_with_results, job, write_batch)


def with_watermark(events: DataFrame, delay_ms: int = ALLOWED_DELAY_MS) -> DataFrame:
    """Add an ``event_time`` timestamp column with a watermark delay of ``delay_ms``."""
    timestamped = events.withColumn("event_time", F.timestamp_millis("event_time_ms"))
    return timestamped.withWatermark("event_time", format_interval(delay_ms))


def filter_after_watermark(events: DataFrame, condition: Column) -> DataFrame:
    """Filter a watermarked stream so that the removed events still advance the watermark.

    The optimizer pushes a filter below the watermark unless it references the event-time column.
    """
    return events.where(F.when(condition, F.col("event_time")) == F.col("event_time"))


def count_by_tumbling_window(
    events: DataFrame, window_ms: int = COUNT_WINDOW_MS
) -> DataFrame:
    """Count events per user and tumbling window in a watermarked stream."""
    counts = events.groupBy(
        "user_id", F.window("event_time", format_interval(window_ms))
    ).agg(F.count("*").alias("event_count"))
    return with_window_bounds(_with_window_start(counts), window_ms, "event_count")


def group_by_session(events: DataFrame, gap_ms: int) -> GroupedData:
    """Group a watermarked stream by user and ``session_window``.

    Events exactly ``gap_ms`` apart belong to the same session.
    """
    return events.groupBy(
        "user_id", F.session_window("event_time", format_interval(gap_ms))
    )


def start_batch_window_count(
    spark: SparkSession,
    job: StreamJob,
    window_ms: int = COUNT_WINDOW_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> StreamingQuery:
    """Append per-user window counts, dropping events whose window closed in an earlier batch."""
    return start_watermarked_stream(
        spark,
        job,
        [],
        lambda events: count_by_tumbling_window(
            with_watermark(events, delay_ms), window_ms
        ),
    )


def start_section_traffic(
    spark: SparkSession,
    job: StreamJob,
    pages: DataFrame,
    window_ms: int = COUNT_WINDOW_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> StreamingQuery:
    """Append event, exact distinct user and top-user event counts per site section and window.

    The first aggregation counts events per user; the second rolls them up when the window closes.
    """
    aggregations = {
        "event_count": F.sum,
        "user_count": F.count,
        "top_user_events": F.max,
    }

    def aggregate_traffic(events: DataFrame) -> DataFrame:
        section_metrics = (
            with_watermark(
                with_section(events.where(has_time()), pages, UNKNOWN_SECTION), delay_ms
            )
            .groupBy(
                "page_section",
                F.window("event_time", format_interval(window_ms)),
                "user_id",
            )
            .count()
            .groupBy("page_section", "window")
            .agg(
                *[
                    agg_func("count").alias(name)
                    for name, agg_func in aggregations.items()
                ]
            )
        )
        return _with_window_start(section_metrics).select(
            "page_section", "window_start_ms", *aggregations
        )

    return start_watermarked_stream(spark, job, ["page_id"], aggregate_traffic)


def _with_window_start(windows: DataFrame) -> DataFrame:
    return windows.withColumn("window_start_ms", F.unix_millis("window.start"))
