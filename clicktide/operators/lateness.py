"""Per-record watermark tracking and late data detection.

An event's *clock* is the maximum event time among all events that arrived before it. The watermark
is the clock minus the allowed delay, and a window closes when the watermark reaches its end. An
event is late for a window that had already closed when it arrived.

By default the clock follows the fastest topic partition. It can instead wait for the slowest: it
is then the minimum of the per-partition clocks, and stalls while a partition is idle.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.events import is_click
from clicktide.functions.time import (
    MIN_TIME_MS,
    add_ms,
    as_column,
    elapsed_ms,
    floor_ms,
    interval_index,
    received_ms,
    widen_to_decimal,
)
from clicktide.operators.counts import sum_sliding_windows
from clicktide.operators.decoding import is_malformed
from clicktide.operators.joins import lookup_join
from clicktide.operators.timeline import (
    Timeline,
    build_arrival_timeline,
    preceding_max_scan,
    suffix_min_scan,
)
from clicktide.settings import (
    ALLOWED_DELAY_MS,
    BURST_RULE,
    COUNT_WINDOW_MS,
    MINUTE_MS,
    BurstRule,
)
from clicktide.storage.workspace import materialize

# Maximum number of values (about 64 MB) in a tick table that is scanned by one task and broadcast.
MAX_TICK_VALUES = 4_000_000


def clock_time_columns(wait_for_partitions: Sequence[int] = ()) -> list[Column]:
    """Return the time columns that advance the clock: one per given partition, or one overall."""
    time_ms = F.col("event_time_ms")
    partition = F.col("topic_partition")
    return [
        F.when(partition == part_id, time_ms) for part_id in wait_for_partitions
    ] or [time_ms]


def build_clocked_timeline(
    events: DataFrame,
    wait_for_partitions: Sequence[int] = (),
    initial_clocks_ms: Sequence[int | None] = (),
    row_count: int | None = None,
) -> Timeline:
    """Build a timeline of all events in arrival order, with the ``clock_ms`` at each arrival.

    ``initial_clocks_ms`` holds the maximum of each :func:`clock_time_columns` column before these
    events.
    """
    time_cols = clock_time_columns(wait_for_partitions)
    scans = {
        f"_latest_{i}": preceding_max_scan(time_col)
        for i, time_col in enumerate(time_cols)
    }
    clocks = [
        F.greatest(scan_name, F.lit(MIN_TIME_MS if initial_ms is None else initial_ms))
        for scan_name, initial_ms in zip_longest(scans, initial_clocks_ms)
    ]
    return (
        build_arrival_timeline(events, row_count=row_count)
        .scan(**scans)
        .with_column("clock_ms", reduce(F.least, clocks))
        .drop(*scans)
    )


def with_coarse_clock(
    events: DataFrame,
    pane_ms: int,
    offsets_ms: Sequence[int],
    row_count: int | None = None,
    max_values: int = MAX_TICK_VALUES,
) -> DataFrame:
    """Add a ``clock_ms`` rounded down to the last offset reached, without shuffling the events.

    Offsets are relative to the start of the event's pane. The clock reaches a timestamp with the
    first arrival whose event time is at or after it. A small lookup table of first arrivals, one
    per *tick* (the interval between two offsets), therefore gives the arrival at which each pane's
    offsets were reached, and each event's arrival is compared with it. Falls back to the exact
    clock if event times are too scattered for this table to be broadcast.
    """
    offsets_ms = sorted(offsets_ms, reverse=True)
    time_ms = F.col("event_time_ms")
    pane = floor_ms("event_time_ms", pane_ms)
    phases = sorted({0, *(offset % pane_ms for offset in offsets_ms)}, reverse=True)
    tick = F.coalesce(
        *[F.when(time_ms - pane >= phase, pane + phase) for phase in phases]
    )
    ticks = events.groupBy(tick.alias("tick_ms")).agg(
        F.min("arrival_seq").alias("first_seq")
    )
    max_ticks = max_values // (1 + len(offsets_ms))
    if (row_count is None or row_count > max_ticks) and ticks.count() > max_ticks:
        return build_clocked_timeline(events, row_count=row_count).rows

    # Each tick also emits a placeholder row with a null arrival to hold its pane's results.
    tick_and_pane = F.stack(
        F.lit(2), "tick_ms", "first_seq", floor_ms("tick_ms", pane_ms), F.lit(None)
    )
    tick_desc_window = Window.orderBy(widen_to_decimal("tick_ms").desc())
    reached_by = [
        F.min("first_seq").over(
            tick_desc_window.rangeBetween(Window.unboundedPreceding, -offset)
        )
        for offset in offsets_ms
    ]
    panes = (
        ticks.select(tick_and_pane.alias("tick_ms", "first_seq"))
        .withColumn("reached_by", F.array(*reached_by))
        .where(F.col("first_seq").isNull())
        .distinct()
    )
    clock_candidates = [
        F.when(F.col("reached_by")[i] < F.col("arrival_seq"), F.col("tick_ms") + offset)
        for i, offset in enumerate(offsets_ms)
    ]
    return events.join(F.broadcast(panes), pane == F.col("tick_ms"), "left").select(
        *events.columns, F.coalesce(*clock_candidates).alias("clock_ms")
    )


def window_close_offsets(window_ms: int, slide_ms: int, delay_ms: int) -> range:
    """Return the offsets from a pane's start at which the windows containing it close."""
    return range(slide_ms + delay_ms, window_ms + delay_ms + 1, slide_ms)


def get_final_clock_ms(events: DataFrame) -> int | None:
    """Return the maximum event time, or ``None`` if there are no events."""
    return events.agg(F.max("event_time_ms")).first()[0]


def is_closed(
    end_ms: Column | str, clock_ms: Column | str, delay_ms: Column | int
) -> Column:
    """Return whether the watermark has reached ``end_ms``; false if the clock is null."""
    closes_at_ms = F.try_add(end_ms, F.lit(delay_ms))
    return F.coalesce(closes_at_ms <= as_column(clock_ms), F.lit(False))


def filter_closed(
    results: DataFrame,
    end_column: str,
    events: DataFrame,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> DataFrame:
    """Keep the windows or sessions that a stream would have emitted by the end of ``events``."""
    return results.where(
        is_closed(end_column, F.lit(get_final_clock_ms(events)), delay_ms)
    )


def late_events(
    events: DataFrame,
    window_ms: int = COUNT_WINDOW_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> DataFrame:
    """Return the events that were late for their tumbling window, with the watermark at arrival."""
    return (
        build_clocked_timeline(events)
        .rows.withColumn("window_end_ms", _window_end_ms(window_ms))
        .where(is_closed("window_end_ms", "clock_ms", delay_ms))
        .withColumn("watermark_ms", F.col("clock_ms") - delay_ms)
        .drop("clock_ms")
    )


def compute_late_click_losses(
    events: DataFrame, rule: BurstRule = BURST_RULE, delay_ms: int = ALLOWED_DELAY_MS
) -> DataFrame:
    """Return sliding windows with late clicks, flagging those that missed an alert as a result."""

    def is_late(start_ms: Column) -> Column:
        return is_closed(start_ms, "clock_ms", rule.window_ms + delay_ms).cast("int")

    offsets_ms = window_close_offsets(rule.window_ms, rule.slide_ms, delay_ms)
    on_time_count = F.col("on_time_count")
    late_count = F.col("late_count")
    return (
        sum_sliding_windows(
            with_coarse_clock(events, rule.slide_ms, offsets_ms).where(is_click()),
            "event_time_ms",
            rule.window_ms,
            rule.slide_ms,
            on_time_count=lambda start_ms: 1 - is_late(start_ms),
            late_count=is_late,
        )
        .where(late_count > 0)
        .withColumn(
            "alert_missed",
            (on_time_count <= rule.threshold)
            & (on_time_count + late_count > rule.threshold),
        )
    )


def sweep_watermark_delays(
    events: DataFrame,
    delays_ms: Sequence[int] = (0, 1_000, 5_000, 30_000, 120_000, 600_000),
    window_ms: int = COUNT_WINDOW_MS,
) -> DataFrame:
    """Count the events and windows that each candidate watermark delay would drop, in one pass."""
    late_counts = [
        F.count_if(is_closed("window_end_ms", "clock_ms", delay)) for delay in delays_ms
    ]
    loss_metrics = (
        with_coarse_clock(events, window_ms, [window_ms + delay for delay in delays_ms])
        .withColumn("window_end_ms", _window_end_ms(window_ms))
        .groupBy("user_id", "window_end_ms")
        .agg(F.count("*").alias("events"), F.array(*late_counts).alias("late_counts"))
        .select("events", F.posexplode("late_counts").alias("delay_no", "late"))
        .groupBy("delay_no")
        .agg(
            F.sum("late").alias("late_events"),
            F.count_if(F.col("late") > 0).alias("affected_windows"),
            F.count_if(F.col("late") == F.col("events")).alias("lost_windows"),
            (F.sum("late") / F.sum("events")).alias("late_share"),
        )
    )
    delay_grid = events.sparkSession.createDataFrame(
        pa.table({"delay_no": range(len(delays_ms)), "delay_ms": delays_ms})
    )
    return (
        delay_grid.join(loss_metrics, "delay_no", "left")
        .drop("delay_no")
        .fillna(0, ["late_events", "affected_windows", "lost_windows"])
    )


def assign_record_times(
    decoded: DataFrame, delay_ms: int = ALLOWED_DELAY_MS
) -> DataFrame:
    """Assign timestamps and watermarks, falling back to ingestion time for malformed records.

    The streaming jobs deliberately avoid this fallback: when old data is replayed, one bad record
    would advance the watermark to the present and make all subsequent records late. This function
    shows that effect. ``watermark_ms`` is the last timestamp considered complete, 1 ms before clock
    minus delay.
    """
    assigned_ms = F.when(is_malformed(), received_ms()).otherwise(
        F.col("event_time_ms")
    )
    timestamped = decoded.select(
        "arrival_seq",
        assigned_ms.alias("assigned_ms"),
        is_malformed().alias("used_fallback"),
    )
    with_clock = (
        build_arrival_timeline(materialize(timestamped))
        .scan(clock_ms=preceding_max_scan("assigned_ms"))
        .rows
    )
    watermark_ms = add_ms(F.greatest("clock_ms", "assigned_ms"), -delay_ms - 1)
    return with_clock.select(*timestamped.columns, watermark_ms.alias("watermark_ms"))


def watermark_progress(
    events: DataFrame,
    window_ms: int = COUNT_WINDOW_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> DataFrame:
    """Return the watermark, its lag and the number of open user windows per arrival minute.

    Open windows range from the one containing the watermark to the one containing the clock, so
    each minute only needs to look up the cumulative user counts of those few windows.
    """
    arrivals = materialize(
        events.groupBy(
            floor_ms(received_ms(), MINUTE_MS).alias("minute_start_ms"),
            "user_id",
            interval_index("event_time_ms", window_ms).alias("window_no"),
        ).agg(
            F.count("*").alias("event_count"), F.max("event_time_ms").alias("latest_ms")
        )
    )
    per_minute = arrivals.groupBy("minute_start_ms").agg(
        F.sum("event_count").alias("event_count"), F.max("latest_ms").alias("latest_ms")
    )
    clock_ms = F.greatest("earlier_ms", "latest_ms")
    watermark_ms = add_ms(clock_ms, -delay_ms)
    open_window_indices = F.sequence(
        interval_index(watermark_ms, window_ms), interval_index(clock_ms, window_ms)
    )
    open_windows = (
        Timeline.of(per_minute, [], ["minute_start_ms"])
        .scan(earlier_ms=preceding_max_scan("latest_ms"))
        .rows.select(
            "minute_start_ms",
            "event_count",
            watermark_ms.alias("watermark_ms"),
            F.explode(open_window_indices).alias("window_no"),
        )
    )
    opened_counts = (
        arrivals.groupBy("user_id", "window_no")
        .agg(F.min("minute_start_ms").alias("minute_start_ms"))
        .groupBy("minute_start_ms", "window_no")
        .agg(F.count("*").alias("opened"))
    )
    running_total = F.sum("opened").over(
        Window.partitionBy("window_no").orderBy("minute_start_ms")
    )
    lag_ms = elapsed_ms("watermark_ms", F.col("minute_start_ms") + MINUTE_MS)
    return (
        open_windows.unionByName(opened_counts, allowMissingColumns=True)
        .withColumn("gathered", F.coalesce(running_total, F.lit(0)))
        .where(F.col("event_count").isNotNull())
        .groupBy(
            "minute_start_ms", "event_count", "watermark_ms", lag_ms.alias("lag_ms")
        )
        .agg(F.sum("gathered").alias("open_windows"))
    )


def compute_partition_lag(
    events: DataFrame,
    window_ms: int = COUNT_WINDOW_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> DataFrame:
    """Count late events per topic partition under fastest- and slowest-partition watermarks.

    Each event's arrival is compared with the two arrivals that close its window, which avoids
    sorting the events.
    """
    windowed = events.withColumn(
        "end_no", interval_index("event_time_ms", window_ms) + 1
    )
    closing_arrivals = materialize(
        _find_closing_arrivals(windowed, window_ms, delay_ms)
    )
    return (
        lookup_join(windowed, closing_arrivals, "end_no", spread_by="arrival_seq")
        .groupBy("topic_partition")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("by_fastest") < F.col("arrival_seq")).alias(
                "late_by_fastest"
            ),
            F.count_if(F.col("by_slowest") < F.col("arrival_seq")).alias(
                "late_by_slowest"
            ),
        )
    )


def _find_closing_arrivals(
    windowed: DataFrame, window_ms: int, delay_ms: int
) -> DataFrame:
    """Find the closing arrivals, ``by_fastest`` and ``by_slowest``, for each window's ``end_no``.

    A partition's watermark advances in steps, each closing all windows up to some end. Under the
    fastest partition, a window closes with the earliest step at or beyond its end. Under the
    slowest, it closes once every step below its end has been passed, and otherwise stays open.
    """
    closes_no = interval_index(add_ms("event_time_ms", -delay_ms), window_ms).alias(
        "closes_no"
    )
    higher_steps_window = (
        Window.partitionBy("topic_partition")
        .orderBy(F.desc("closes_no"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    watermark_steps = materialize(
        windowed.groupBy("topic_partition", "end_no", closes_no)
        .agg(F.min("arrival_seq").alias("reached_by"))
        .withColumn("left_by", F.min("reached_by").over(higher_steps_window))
    )
    # Until its first event, a partition's watermark is a sentinel value below all windows.
    initial_steps = watermark_steps.groupBy("topic_partition").agg(
        F.lit(MIN_TIME_MS).alias("closes_no"), F.min("reached_by").alias("left_by")
    )
    window_ends = (
        watermark_steps.unionByName(initial_steps, allowMissingColumns=True)
        .withColumns(
            {"end_no": F.col("closes_no"), "never_left": F.col("left_by").isNull()}
        )
        .unionByName(watermark_steps.select("end_no"), allowMissingColumns=True)
        .groupBy("end_no")
        .agg(
            F.min("reached_by").alias("reached_by"),
            F.max("left_by").alias("left_by"),
            F.max("never_left").alias("never_left"),
        )
    )
    scanned = Timeline.of(window_ends, [], ["end_no"]).scan(
        by_fastest=suffix_min_scan("reached_by"),
        all_left_by=preceding_max_scan("left_by"),
        one_is_stuck=preceding_max_scan("never_left"),
    )
    by_slowest = F.when(~F.col("one_is_stuck"), F.col("all_left_by"))
    return scanned.rows.select("end_no", "by_fastest", by_slowest.alias("by_slowest"))


def _window_end_ms(window_ms: int) -> Column:
    """Return the end of the event's tumbling window, or null if it overflows 64 bits."""
    return F.try_multiply(
        interval_index("event_time_ms", window_ms) + 1, F.lit(window_ms)
    )
