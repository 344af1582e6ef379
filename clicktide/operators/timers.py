"""Inactivity timers evaluated in arrival order, as in a streaming job, not in event-time order.

Each user has one timer. Every event, however late, resets it to the event's time plus the session
gap, even if that moves it earlier. The timer fires only if the watermark passes it before the
user's next event arrives. A real inactivity gap can therefore go unreported, and a delayed event
can cause a spurious timeout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.lateness import (
    build_clocked_timeline,
    get_final_clock_ms,
    is_closed,
)
from clicktide.operators.sessions import find_inactivity_gaps
from clicktide.operators.slicing import SLICE_COLUMN
from clicktide.operators.timeline import Timeline
from clicktide.settings import ALLOWED_DELAY_MS, SESSION_GAP_MS
from clicktide.storage.workspace import materialize

FIRED = "fired"
CANCELLED = "cancelled"
PENDING = "pending"

# The only event columns needed to evaluate timers.
TIMER_INPUT_COLUMNS = ("arrival_seq", "user_id", "event_time_ms")


def has_expired(
    time_ms: Column | str, clock_ms: Column | str, threshold_ms: int
) -> Column:
    """Return whether the clock is strictly more than ``threshold_ms`` past ``time_ms``."""
    return is_closed(time_ms, clock_ms, threshold_ms + 1)


def with_adjacent_arrivals(clocked_timeline: Timeline) -> DataFrame:
    """Add values from the user's previous and next arrivals without another shuffle.

    Within each slice of the arrival order, ``previous_ms`` is the time of the user's previous event
    and ``next_clock_ms`` is the clock when their next event arrives. ``at_edge`` flags the boundary
    events: a user's first and last in the slice.
    """
    user_window = Window.partitionBy(SLICE_COLUMN, "user_id").orderBy("arrival_seq")
    return (
        clocked_timeline.with_column(
            "previous_ms", F.lag("event_time_ms").over(user_window)
        )
        .with_column("next_clock_ms", F.lead("clock_ms").over(user_window))
        .with_column(
            "at_edge", F.col("previous_ms").isNull() | F.col("next_clock_ms").isNull()
        )
        .rows
    )


def resolve_timers(
    events: DataFrame,
    end_clock_ms: int | None,
    gap_ms: int = SESSION_GAP_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
    order: Sequence[str] = ("arrival_seq",),
) -> DataFrame:
    """Add ``timer_ms``, ``outcome`` and ``moved_back`` to :func:`with_adjacent_arrivals` output.

    Only boundary events are shuffled by user, at most two per user and slice regardless of skew.
    ``moved_back`` flags an event that cancelled a later timer than the one it sets.
    """
    user_window = Window.partitionBy("user_id").orderBy(*order)
    boundary_events = events.where("at_edge").withColumns(
        {
            "previous_ms": F.coalesce(
                "previous_ms", F.lag("event_time_ms").over(user_window)
            ),
            "next_clock_ms": F.coalesce(
                "next_clock_ms", F.lead("clock_ms").over(user_window)
            ),
        }
    )
    threshold_ms = gap_ms + delay_ms
    last_clock_ms = F.coalesce("next_clock_ms", F.lit(end_clock_ms))
    outcome = (
        F.when(has_expired("event_time_ms", last_clock_ms, threshold_ms), FIRED)
        .when(F.col("next_clock_ms").isNotNull(), CANCELLED)
        .otherwise(PENDING)
    )
    is_out_of_order = F.coalesce(
        F.col("previous_ms") > F.col("event_time_ms"), F.lit(False)
    )
    timer_columns = {
        "timer_ms": F.try_add("event_time_ms", F.lit(gap_ms)),
        "outcome": outcome,
        "moved_back": is_out_of_order
        & ~has_expired("previous_ms", "clock_ms", threshold_ms),
    }
    return (
        events.where(~F.col("at_edge"))
        .union(boundary_events)
        .withColumns(timer_columns)
    )


def may_fire(gap_ms: int = SESSION_GAP_MS, delay_ms: int = ALLOWED_DELAY_MS) -> Column:
    """Return a predicate that excludes timers already known to be cancelled, as most are.

    Requires the columns added by :func:`with_adjacent_arrivals`.
    """
    return F.col("at_edge") | has_expired(
        "event_time_ms", "next_clock_ms", gap_ms + delay_ms
    )


def compute_timer_outcomes(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS, delay_ms: int = ALLOWED_DELAY_MS
) -> DataFrame:
    """Return the outcome of each event's timer: fired, cancelled or pending."""
    arrivals = materialize(
        with_adjacent_arrivals(
            build_clocked_timeline(events.select(*TIMER_INPUT_COLUMNS))
        )
    )
    return resolve_timers(
        arrivals, get_final_clock_ms(events), gap_ms, delay_ms
    ).select("arrival_seq", "user_id", "timer_ms", "outcome", "moved_back")


def find_fired_timers(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS, delay_ms: int = ALLOWED_DELAY_MS
) -> DataFrame:
    """Return the fired timers, each with the ``arrival_seq`` of the event that set it."""
    arrivals = with_adjacent_arrivals(
        build_clocked_timeline(events.select(*TIMER_INPUT_COLUMNS))
    )
    candidates = materialize(arrivals.where(may_fire(gap_ms, delay_ms)))
    return (
        resolve_timers(candidates, get_final_clock_ms(events), gap_ms, delay_ms)
        .where(F.col("outcome") == FIRED)
        .select("arrival_seq", "user_id", "timer_ms")
    )


def build_session_log(events: DataFrame, fired_timers: DataFrame) -> DataFrame:
    """Build a log with one ``received`` row per event and one ``timeout`` row per fired timer."""

    def to_log_entries(df: DataFrame, kind: str, time_column: str) -> DataFrame:
        return df.select(
            "arrival_seq",
            F.lit(kind).alias("kind"),
            "user_id",
            F.col(time_column).alias("time_ms"),
        )

    return to_log_entries(events, "received", "event_time_ms").union(
        to_log_entries(fired_timers, "timeout", "timer_ms")
    )


def find_timeout_mismatches(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS, delay_ms: int = ALLOWED_DELAY_MS
) -> DataFrame:
    """Find inactivity gaps without a timeout (missed) and timeouts without a gap (spurious)."""
    inactivity_gaps = (
        find_inactivity_gaps(events, gap_ms)
        .where(has_expired("timeout_ms", F.lit(get_final_clock_ms(events)), delay_ms))
        .select("user_id", "timeout_ms", F.lit(True).alias("is_silence"))
    )
    fired_timers = find_fired_timers(events, gap_ms, delay_ms).select(
        "user_id", "timer_ms", F.lit(False)
    )
    return (
        inactivity_gaps.union(fired_timers)
        .groupBy("user_id", "timeout_ms")
        .agg(
            F.when(F.bool_and("is_silence"), "missed")
            .when(~F.bool_or("is_silence"), "spurious")
            .alias("difference")
        )
        .where(F.col("difference").isNotNull())
    )
