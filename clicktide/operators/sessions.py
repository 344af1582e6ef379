"""Event-time sessionization: a session ends when a user is inactive for longer than the gap.

Events are pre-aggregated per user and *time bucket* (``cell_ms``), an epoch-aligned interval as
long as the gap. No inactivity within a bucket can end a session, so one row can represent all its
events. This happens before any shuffle and reduces even the most active user to one row per
bucket, 2,880 a day by default. Only the buckets are then scanned per user.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.events import is_click
from clicktide.functions.time import (
    MIN_TIME_MS,
    add_ms,
    floor_ms,
    interval_index,
    utc_date,
)
from clicktide.operators.bursts import mark_burst_panes, pane_start
from clicktide.operators.slicing import SLICE_COLUMN
from clicktide.operators.timeline import Timeline
from clicktide.settings import (
    BURST_RULE,
    MINUTE_MS,
    SESSION_GAP_MS,
    BurstRule,
    require_positive,
)
from clicktide.storage.workspace import materialize

SESSION_KEY = ("user_id", "session_start_ms")


def time_bucket_start(width_ms: int) -> Column:
    """Return the start of the event's time bucket as ``cell_ms``."""
    require_positive(gap_ms=width_ms)
    return floor_ms("event_time_ms", width_ms).alias("cell_ms")


def aggregate_time_spans(
    events: DataFrame, keys: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Aggregate ``first_ms``, ``last_ms``, ``event_count`` and ``aggs`` by user and ``keys``."""
    return events.groupBy("user_id", *keys).agg(
        F.min("event_time_ms").alias("first_ms"),
        F.max("event_time_ms").alias("last_ms"),
        F.count("*").alias("event_count"),
        *aggs,
    )


def session_start_of_span(gap_ms: int) -> Column:
    """Return the session start for a span ``[first_ms, last_ms]``.

    A span must not contain inactivity longer than ``gap_ms``. A user's spans may overlap.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_ms")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_session = add_ms("first_ms", -gap_ms) <= F.max("last_ms").over(
        preceding_window
    )
    return F.max(F.when(continues_session, None).otherwise(F.col("first_ms"))).over(
        user_window
    )


def sessionize_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Add the ``session_start_ms`` of each span."""
    return spans.withColumn("session_start_ms", session_start_of_span(gap_ms))


def merge_spans(sessionized_spans: DataFrame, *aggs: Column) -> DataFrame:
    """Merge sessionized spans into one row per session, with its end, event count and ``aggs``."""
    return sessionized_spans.groupBy(*SESSION_KEY).agg(
        F.max("last_ms").alias("session_end_ms"),
        F.sum("event_count").alias("event_count"),
        *aggs,
    )


def sessionize_events(timeline: Timeline, gap_ms: int = SESSION_GAP_MS) -> Timeline:
    """Add ``session_start_ms`` to every event of a user timeline.

    For a slice that begins mid-session, the session start is derived from the user's time buckets.
    """
    slice_session_starts = (
        sessionize_spans(
            aggregate_time_spans(
                timeline.cut_rows, [SLICE_COLUMN, time_bucket_start(gap_ms)]
            ),
            gap_ms,
        )
        .groupBy("user_id", SLICE_COLUMN)
        .agg(F.min("session_start_ms").alias("session_start_ms"))
    )
    time_ms = F.col("event_time_ms")
    slice_window = timeline.slice_window()
    previous_ms = F.lag(time_ms).over(slice_window)
    start_ms = F.when(
        previous_ms.isNull(), F.coalesce("session_start_ms", time_ms)
    ).when(add_ms(time_ms, -gap_ms) > previous_ms, time_ms)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return timeline.join_slices(slice_session_starts).with_column(
        "session_start_ms", F.max(start_ms).over(running_window)
    )


def sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return each session's first and last event time and its event count."""
    return merge_spans(
        sessionize_spans(
            aggregate_time_spans(events, [time_bucket_start(gap_ms)]), gap_ms
        )
    )


def session_timeouts(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return sessions with their ``timeout_ms``, the last event time plus the inactivity gap."""
    return sessions(events, gap_ms).withColumn(
        "timeout_ms", add_ms("session_end_ms", gap_ms)
    )


def find_inactivity_gaps(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Find each ``last_event_ms`` after which the user was inactive through ``timeout_ms``.

    Timeouts use event-time semantics: arrival order is ignored, and a next event exactly one gap
    later keeps the session alive. For the behavior of a live timer, see
    :func:`clicktide.operators.timers.compute_timer_outcomes`.

    Only a time bucket's last event can time out, and only the next bucket's first event can prevent
    it. Each event is also copied to the previous bucket, so one aggregation suffices with no sort.
    """
    require_positive(gap_ms=gap_ms)
    time_ms = F.col("event_time_ms")
    bucket = interval_index("event_time_ms", gap_ms)
    in_bucket = F.col("cells_back") == 0
    timeout_ms = add_ms("last_event_ms", gap_ms)
    return (
        events.select(
            "*", F.posexplode(F.array(bucket, bucket - 1)).alias("cells_back", "cell")
        )
        .groupBy("user_id", "cell")
        .agg(
            F.max(F.when(in_bucket, time_ms)).alias("last_event_ms"),
            F.min(F.when(~in_bucket, time_ms)).alias("next_event_ms"),
        )
        .where(F.col("next_event_ms").isNull() | (F.col("next_event_ms") > timeout_ms))
        .select("user_id", "last_event_ms", timeout_ms.alias("timeout_ms"))
    )


def build_session_details(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Build a table of numbered sessions with clicks, distinct pages, and entry and exit pages."""
    event = F.struct("event_time_ms", "arrival_seq", "page_id")
    visits = aggregate_time_spans(
        events,
        [time_bucket_start(gap_ms), "page_id"],
        F.count_if(is_click()).alias("click_count"),
        F.min(event).alias("entry"),
        F.max(event).alias("exit"),
    )
    visits = materialize(visits)
    user_window = Window.partitionBy("user_id").orderBy("first_ms")
    is_session_start = F.col("first_ms") == F.col("session_start_ms")
    spans = visits.groupBy("user_id", "cell_ms").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    )
    bucket_sessions = sessionize_spans(spans, gap_ms).select(
        "user_id",
        "cell_ms",
        F.count_if(is_session_start).over(user_window).alias("session_no"),
    )
    session_aggs = [
        F.sum("event_count").alias("event_count"),
        F.sum("click_count").alias("click_count"),
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
    ]
    return (
        visits.join(bucket_sessions, ["user_id", "cell_ms"])
        .groupBy("user_id", "session_no")
        .agg(*session_aggs, F.count_distinct("page_id").alias("page_count"))
        .select(
            "user_id",
            "session_no",
            F.col("entry.event_time_ms").alias("session_start_ms"),
            F.col("exit.event_time_ms").alias("session_end_ms"),
            "event_count",
            "click_count",
            "page_count",
            F.col("entry.page_id").alias("entry_page_id"),
            F.col("exit.page_id").alias("exit_page_id"),
        )
    )


def sweep_session_gaps(
    events: DataFrame,
    gaps_ms: Sequence[int] = (10_000, 30_000, 60_000, 300_000, 1_800_000),
) -> DataFrame:
    """Compute session counts and durations for each candidate gap in one pass over the events."""
    duration_ms = F.max("last_ms") - F.min("first_ms")
    session_metrics = (
        aggregate_time_spans(events, [time_bucket_start(min(gaps_ms))])
        .withColumn(
            "starts", F.array(*[session_start_of_span(gap_ms) for gap_ms in gaps_ms])
        )
        .select("*", F.posexplode("starts").alias("gap_no", "session_start_ms"))
        .groupBy("gap_no", *SESSION_KEY)
        .agg(
            duration_ms.alias("duration_ms"), F.sum("event_count").alias("event_count")
        )
        .groupBy("gap_no")
        .agg(
            F.count("*").alias("session_count"),
            F.count_if(F.col("event_count") == 1).alias("single_event_sessions"),
            F.avg("duration_ms").alias("mean_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
        )
    )
    gap_grid = events.sparkSession.createDataFrame(
        pa.table({"gap_no": range(len(gaps_ms)), "gap_ms": gaps_ms})
    )
    return (
        gap_grid.join(session_metrics, "gap_no", "left")
        .drop("gap_no")
        .fillna(0, ["session_count", "single_event_sessions"])
    )


def concurrent_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count open, newly started and peak concurrent sessions per minute.

    A session is open until it times out. It is clipped to each minute it overlaps, so the sweep
    line runs independently per minute, over at most one row per millisecond.
    """
    start_ms, end_ms, minute = map(
        F.col, ("session_start_ms", "timeout_ms", "minute_start_ms")
    )
    minutes = F.sequence(
        *[interval_index(time, MINUTE_MS) for time in (start_ms, end_ms - 1)]
    )
    # Only the start of the earliest minute in the 64-bit range can overflow.
    minute_start_ms = F.coalesce(
        F.try_multiply("minute_no", F.lit(MINUTE_MS)), F.lit(MIN_TIME_MS)
    )
    open_ms = F.greatest(start_ms, minute)
    close_ms = F.least(end_ms, add_ms(minute, MINUTE_MS))
    deltas = F.array(
        F.struct(open_ms.alias("instant_ms"), F.lit(1).alias("change")),
        F.struct(close_ms.alias("instant_ms"), F.lit(-1).alias("change")),
    )
    is_increment = F.col("change") == 1
    minute_window = Window.partitionBy("minute_start_ms").orderBy("instant_ms")
    return (
        session_timeouts(events, gap_ms)
        .select(start_ms, end_ms, F.explode(minutes).alias("minute_no"))
        .withColumn("minute_start_ms", minute_start_ms)
        .select(minute, start_ms, F.inline(deltas))
        .groupBy(minute, "instant_ms")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(is_increment).alias("opened"),
            F.count_if(is_increment & (start_ms >= minute)).alias("started"),
        )
        .withColumn("open_now", F.sum("change").over(minute_window))
        .groupBy(minute)
        .agg(
            F.sum("opened").alias("open_sessions"),
            F.sum("started").alias("started_sessions"),
            F.max("open_now").alias("peak_sessions"),
        )
    )


def summarize_daily_sessions(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS, rule: BurstRule = BURST_RULE
) -> DataFrame:
    """Summarize sessions per day, split by whether they contain a click burst.

    The median duration is exact. It is computed from a histogram to avoid shuffling all of a day's
    sessions to one task.
    """
    panes = aggregate_time_spans(
        events,
        [pane_start(rule), time_bucket_start(gap_ms)],
        F.count_if(is_click()).alias("pane_clicks"),
    )
    flagged_sessions = merge_spans(
        sessionize_spans(mark_burst_panes(panes, rule), gap_ms),
        F.max("in_burst").alias("has_burst"),
    )
    keys = ["session_date", "has_burst"]
    user_session_rank = F.row_number().over(
        Window.partitionBy("user_id", *keys).orderBy("session_start_ms")
    )
    histogram = (
        flagged_sessions.withColumn("session_date", utc_date("session_start_ms"))
        .withColumn("counts_user", user_session_rank == 1)
        .groupBy(
            *keys,
            (F.col("session_end_ms") - F.col("session_start_ms")).alias("duration_ms"),
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("counts_user").alias("users"),
            F.count_if(F.col("event_count") == 1).alias("singles"),
            F.sum("event_count").alias("events"),
        )
    )
    day_window = Window.partitionBy(*keys)
    running_total = F.sum("sessions").over(day_window.orderBy("duration_ms"))
    return (
        histogram.withColumn(
            "upper_half", 2 * running_total >= F.sum("sessions").over(day_window)
        )
        .groupBy(*keys)
        .agg(
            F.sum("sessions").alias("session_count"),
            F.sum("users").alias("user_count"),
            F.sum("singles").alias("single_event_sessions"),
            F.min(F.when(F.col("upper_half"), F.col("duration_ms"))).alias(
                "median_duration_ms"
            ),
            (F.sum("events") / F.sum("sessions")).alias("mean_events"),
        )
    )
