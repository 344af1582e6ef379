"""Event counts: per-user running totals, tumbling and sliding windows, rankings and rollups."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktide.functions.time import add_ms, floor_ms, interval_index, widen_to_decimal
from clicktide.operators.timeline import build_arrival_timeline, running_sum_scan
from clicktide.settings import (
    COUNT_WINDOW_MS,
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    WEEK_DAYS,
    require_positive,
)

ROLLUP_GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}

_WINDOWS_PER_BLOCK = 6


def filter_by_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Return events whose type equals ``event_type``. The filter is pushed down to the scan."""
    return events.where(F.col("event_type") == event_type)


def with_running_counts(events: DataFrame) -> DataFrame:
    """Add ``event_count``: the user's running count in arrival order, including this event."""
    return (
        build_arrival_timeline(events, "user_id")
        .scan(event_count=running_sum_scan(F.lit(1)))
        .rows
    )


def sum_sliding_windows(
    df: DataFrame,
    time_column: str,
    window_ms: int,
    slide_ms: int,
    **measures: Callable[[Column], Column],
) -> DataFrame:
    """Sum measures per user and ``window_start_ms`` for every non-empty sliding window.

    A measure maps a window's start to the row's contribution to that window. Consecutive windows
    are aggregated together as one block. This needs a single shuffle of one row per user and block,
    whereas exploding each row into all its windows would shuffle several times as many. Windows
    that would start before the minimum 64-bit timestamp are omitted.
    """
    windows_per_block = min(_WINDOWS_PER_BLOCK, window_ms // slide_ms)
    block_ms = windows_per_block * slide_ms
    first_measure = next(iter(measures))
    block_offset_ms = F.pmod(time_column, F.lit(block_ms))
    min_block_shift = interval_index(block_offset_ms - (window_ms - slide_ms), block_ms)
    shift = F.col("block_shift")
    in_block_ms = F.col("in_block_ms")

    def aggregate_window(index: int) -> Column:
        start_ms = F.try_multiply(
            F.col("block_no") * windows_per_block + index, F.lit(slide_ms)
        )
        in_window = in_block_ms.between(
            index * slide_ms, index * slide_ms + window_ms - 1
        )
        sums = [
            F.sum(F.when(in_window, measure(start_ms))).alias(name)
            for name, measure in measures.items()
        ]
        return F.struct(start_ms.alias("window_start_ms"), *sums)

    return (
        df.withColumn("block_shift", F.explode(F.sequence(min_block_shift, F.lit(0))))
        .withColumn("block_no", interval_index(time_column, block_ms) + shift)
        .withColumn("in_block_ms", block_offset_ms - shift * block_ms)
        .groupBy("user_id", "block_no")
        .agg(F.array(*map(aggregate_window, range(windows_per_block))).alias("windows"))
        .select("user_id", F.inline("windows"))
        .where(F.col(first_measure).isNotNull() & F.col("window_start_ms").isNotNull())
    )


def with_window_bounds(
    counts: DataFrame, window_ms: int, *measures: Column | str
) -> DataFrame:
    """Select the user, both bounds of the half-open window, and the given measures."""
    window_end_ms = add_ms("window_start_ms", window_ms).alias("window_end_ms")
    return counts.select("user_id", "window_start_ms", window_end_ms, *measures)


def count_tumbling_windows(
    events: DataFrame, window_ms: int = COUNT_WINDOW_MS
) -> DataFrame:
    """Return the ``event_count`` per user and non-empty tumbling event-time window."""
    require_positive(window_ms=window_ms)
    counts = events.groupBy(
        "user_id", floor_ms("event_time_ms", window_ms).alias("window_start_ms")
    ).agg(F.count("*").alias("event_count"))
    return with_window_bounds(counts, window_ms, "event_count")


def rank_top_users_per_hour(events: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` most active users per hour and their share of that hour's events.

    Spark applies the rank limit before and after the shuffle, so a high-volume hour contributes
    only ``top`` rows per task.
    """
    counts = events.groupBy(
        floor_ms("event_time_ms", HOUR_MS).alias("hour_start_ms"), "user_id"
    ).agg(F.count("*").alias("event_count"))
    totals = counts.groupBy("hour_start_ms").agg(
        F.sum("event_count").alias("hour_events")
    )
    rank_window = Window.partitionBy("hour_start_ms").orderBy(
        F.desc("event_count"), "user_id"
    )
    return (
        counts.withColumn("user_rank", F.row_number().over(rank_window))
        .where(F.col("user_rank") <= top)
        .join(totals, "hour_start_ms")
        .select(
            "hour_start_ms",
            "user_rank",
            "user_id",
            "event_count",
            (F.col("event_count") / F.col("hour_events")).alias("hour_share"),
        )
    )


def build_activity_rollup(events: DataFrame) -> DataFrame:
    """Count events and exact distinct users per minute, hour and day, by event type and overall."""
    windows = F.array(
        *[
            F.struct(
                F.lit(grain).alias("grain"),
                floor_ms("event_time_ms", width_ms).alias("window_start_ms"),
            )
            for grain, width_ms in ROLLUP_GRAINS.items()
        ]
    )
    group_keys = ["grain", "window_start_ms", "user_id"]
    return (
        events.select("user_id", "event_type", F.inline(windows))
        .groupingSets(
            [group_keys, [*group_keys, "event_type"]], *group_keys, "event_type"
        )
        .agg(
            (F.grouping("event_type") == 1).alias("all_types"),
            F.count("*").alias("events"),
        )
        .groupBy("grain", "window_start_ms", "all_types", "event_type")
        .agg(F.sum("events").alias("event_count"), F.count("*").alias("user_count"))
    )


def sum_between(
    value: Column | str, window: WindowSpec, start: int, end: int
) -> Column:
    """Sum over the range frame ``[start, end]`` in constant time per row, returning 0 if empty.

    Spark recomputes a sliding frame for every row but updates growing frames incrementally, so
    this takes the difference of two cumulative sums.
    """

    def cumulative_sum(offset: int) -> Column:
        total = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return F.coalesce(total, F.lit(0))

    return cumulative_sum(end) - cumulative_sum(start - 1)


def detect_rate_spikes(
    events: DataFrame,
    window_ms: int = COUNT_WINDOW_MS,
    baseline_ms: int = WEEK_DAYS * DAY_MS,
    min_baseline_windows: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Return windows in which a user's event count exceeds ``factor`` times their baseline.

    The baseline is the mean count over the user's recent non-empty windows. Each user's partition
    has one row per non-empty window, regardless of event volume.
    """
    by_time = Window.partitionBy("user_id").orderBy(widen_to_decimal("window_start_ms"))
    scaled_count = F.col("event_count") * F.col("baseline_windows")
    return (
        count_tumbling_windows(events, window_ms)
        .select(
            "user_id",
            "window_start_ms",
            "event_count",
            sum_between(F.lit(1), by_time, -baseline_ms, -1).alias("baseline_windows"),
            sum_between("event_count", by_time, -baseline_ms, -1).alias(
                "baseline_events"
            ),
        )
        .where(F.col("baseline_windows") >= min_baseline_windows)
        .where(scaled_count > factor * F.col("baseline_events"))
        .withColumn("spike_ratio", scaled_count / F.col("baseline_events"))
    )
