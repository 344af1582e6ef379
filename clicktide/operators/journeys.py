"""User journey analysis: dwell time, page transitions, top paths and the conversion funnel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import elapsed_ms, utc_date
from clicktide.operators.enrichment import BASKET, PAYMENT, with_section
from clicktide.operators.sessions import (
    SESSION_KEY,
    time_bucket_start,
    sessionize_events,
    sessionize_spans,
    aggregate_time_spans,
)
from clicktide.operators.slicing import SLICE_COLUMN
from clicktide.operators.timeline import lead_scan, lag_scan, build_user_timeline
from clicktide.settings import SESSION_GAP_MS

FUNNEL_STEPS = ("catalog", "item", BASKET, PAYMENT)


def with_next_event(events: DataFrame) -> DataFrame:
    """Add ``pause_ms`` until the user's next event, and that event's page and ``arrival_seq``."""
    timeline = build_user_timeline(events).scan(
        next_time_ms=lead_scan("event_time_ms"),
        next_page_id=lead_scan("page_id"),
        next_arrival_seq=lead_scan("arrival_seq"),
    )
    return timeline.rows.withColumn(
        "pause_ms", elapsed_ms("event_time_ms", "next_time_ms")
    )


def extract_page_transitions(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return one row per pair of consecutive events in a session that are on different pages.

    Each transition takes the timestamp and ``arrival_seq`` of the second event.
    """
    return (
        with_next_event(events)
        .where(
            (F.col("pause_ms") <= gap_ms) & (F.col("page_id") != F.col("next_page_id"))
        )
        .select(
            "user_id",
            F.col("next_arrival_seq").alias("arrival_seq"),
            F.col("next_time_ms").alias("event_time_ms"),
            F.col("page_id").alias("from_page_id"),
            F.col("next_page_id").alias("to_page_id"),
        )
    )


def page_transitions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count transitions and distinct users per page pair.

    ``move_share`` is the pair's share of all transitions out of the source page.
    """
    transitions = (
        extract_page_transitions(events, gap_ms)
        .groupBy("from_page_id", "to_page_id")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    # Each window partition has one row per destination page, regardless of transition volume.
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_page_id"))
    return transitions.withColumn("move_share", F.col("move_count") / outgoing_total)


def page_dwell_and_exits(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Compute dwell time, entries, exits, session count and exit rate per page."""
    timeline = sessionize_events(build_user_timeline(events), gap_ms).scan(
        previous_ms=lag_scan("event_time_ms"), next_ms=lead_scan("event_time_ms")
    )
    pause_ms = elapsed_ms("event_time_ms", "next_ms")
    has_next_in_session = pause_ms <= gap_ms
    has_previous_in_session = F.col("previous_ms") >= F.col("session_start_ms")
    return (
        timeline.rows.where(F.col("page_id").isNotNull())
        .groupBy("page_id")
        .agg(
            F.count("*").alias("event_count"),
            F.sum(F.when(has_next_in_session, pause_ms).otherwise(0)).alias(
                "total_dwell_ms"
            ),
            (F.count("*") - F.count_if(has_previous_in_session)).alias("entry_count"),
            (F.count("*") - F.count_if(has_next_in_session)).alias("exit_count"),
            F.count_distinct(*SESSION_KEY).alias("session_count"),
        )
        .withColumn("exit_rate", F.col("exit_count") / F.col("session_count"))
    )


def top_page_paths(
    events: DataFrame, top: int = 100, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return the ``top`` three-page paths, ranked by session count.

    Events without a page are skipped, and consecutive events on the same page count as one visit.
    """
    visit = F.struct("session_start_ms", "page_id")
    projected = events.select("user_id", "event_time_ms", "arrival_seq", "page_id")
    visits = (
        sessionize_events(build_user_timeline(projected), gap_ms)
        .where(F.col("page_id").isNotNull())
        .stored()
        .scan(before=lag_scan(visit))
        .where(~visit.eqNullSafe(F.col("before")))
        .stored()
        .scan(after=lead_scan(visit))
    )
    path_columns = ["first_page_id", "second_page_id", "third_page_id"]
    sort_order = [F.desc("session_count"), *path_columns]
    return (
        visits.rows.where(
            F.col("before.session_start_ms") == F.col("after.session_start_ms")
        )
        .groupBy(
            F.col("before.page_id").alias("first_page_id"),
            F.col("page_id").alias("second_page_id"),
            F.col("after.page_id").alias("third_page_id"),
        )
        .agg(
            F.count_distinct(*SESSION_KEY).alias("session_count"),
            F.count("*").alias("occurrence_count"),
        )
        .orderBy(*sort_order)
        .limit(top)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("path_rank"), "*"
        )
    )


def compute_funnel(
    events: DataFrame,
    pages: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Count the sessions per day that reach each step, visiting the sections in ``steps`` in order.

    A session may be too large for one task, so it is matched in segments. For each step, a segment
    records the earliest step (``origin``) from which its own events lead to that step. A session
    reaches a step in a segment if its preceding segments reached the step before that origin.
    """
    timeline = build_user_timeline(events)
    segments = with_section(timeline.sliced, pages).select(
        "*", time_bucket_start(gap_ms)
    )
    preceding_events_frame = (
        Window.partitionBy("user_id", SLICE_COLUMN, "cell_ms")
        .orderBy(*timeline.order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    origin_aggs = []
    previous_step_origin = F.lit(None)
    for step_no, section in enumerate(steps, start=1):
        name = f"origin_{step_no}"
        origin = F.coalesce(previous_step_origin, F.lit(step_no))
        segments = segments.withColumn(
            name, F.when(F.col("page_section") == section, origin)
        )
        previous_step_origin = F.min(name).over(preceding_events_frame)
        origin_aggs.append(F.min(name).alias(name))

    progress = sessionize_spans(
        aggregate_time_spans(segments, [SLICE_COLUMN, "cell_ms"], *origin_aggs), gap_ms
    )
    progress = progress.withColumn("reached", F.lit(0))
    preceding_segments_frame = (
        Window.partitionBy(*SESSION_KEY)
        .orderBy("cell_ms", SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for step_no in range(1, len(steps) + 1):
        previous_max_step = F.coalesce(
            F.max("reached").over(preceding_segments_frame), F.lit(0)
        )
        reaches_step = F.col(f"origin_{step_no}") <= previous_max_step + 1
        progress = progress.withColumn(
            "reached", F.when(reaches_step, step_no).otherwise(F.col("reached"))
        )

    return (
        progress.groupBy(*SESSION_KEY)
        .agg(F.max("reached").alias("reached"))
        .groupBy(utc_date("session_start_ms").alias("session_date"))
        .agg(
            F.count("*").alias("session_count"),
            *[
                F.count_if(F.col("reached") >= step_no).alias(f"reached_{section}")
                for step_no, section in enumerate(steps, start=1)
            ],
        )
    )
