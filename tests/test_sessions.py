import pytest

from clicktide import schemas
from clicktide.operators import journeys, sessions, timers
from tests.support import Event, archive, create_df, rows


def test_gap_equal_to_timeout_does_not_split_session(spark):
    events = archive(spark, [Event("u", time) for time in (60_001, 0, 30_000, 30_000)])

    assert rows(sessions.find_inactivity_gaps(events)) == [
        ("u", 30_000, 60_000),
        ("u", 60_001, 90_001),
    ]
    assert rows(sessions.sessions(events)) == [
        ("u", 0, 30_000, 3),
        ("u", 60_001, 60_001, 1),
    ]


def test_entry_and_exit_pages_break_ties_by_arrival_order_and_allow_nulls(spark):
    events = [
        Event("u", 5, page=None),
        Event("u", 5, "scroll", "a"),
        Event("u", 5, page="b"),
    ]
    events += [Event("u", 99_000, page="a"), Event("u", 99_000, page=None)]

    assert rows(sessions.build_session_details(archive(spark, events))) == [
        ("u", 1, 5, 5, 3, 2, 2, None, "b"),
        ("u", 2, 99_000, 99_000, 2, 2, 1, "a", None),
    ]


def test_adjacent_sessions_are_not_concurrent(spark):
    events = archive(spark, [Event("a", 10_000), Event("b", 40_000)])

    assert rows(sessions.concurrent_sessions(events)) == [
        (0, 2, 2, 1),
        (60_000, 1, 0, 1),
    ]


def test_gap_sweep_reports_every_gap_for_empty_input(spark):
    sweep_results = sessions.sweep_session_gaps(archive(spark, []), gaps_ms=(5, 7))

    assert rows(sweep_results) == [(5, 0, 0, None, None), (7, 0, 0, None, None)]


def test_funnel_tracks_steps_across_long_session(spark):
    pages = create_df(
        spark,
        schemas.SITE_PAGES_SCHEMA,
        [(step, step) for step in journeys.FUNNEL_STEPS],
    )
    visited_pages = [
        "payment",
        "item",
        "catalog",
        "basket",
        "item",
        "payment",
        "basket",
    ]
    path = [page for step in visited_pages for page in (step, *["elsewhere"] * 80)]
    events = archive(
        spark, [Event("u", 700 * n, page=page) for n, page in enumerate(path)]
    )

    assert [row[1:] for row in rows(journeys.compute_funnel(events, pages))] == [
        (1, 1, 1, 1, 0)
    ]


def test_null_pages_are_skipped_in_paths_but_break_transitions(spark):
    visited_pages = ["a", None, "a", "b", None, "c"]
    events = archive(
        spark, [Event("u", n, page=page) for n, page in enumerate(visited_pages)]
    )

    assert rows(journeys.top_page_paths(events)) == [(1, "a", "b", "c", 1, 1)]
    assert rows(journeys.page_transitions(events)) == [("a", "b", 1, 1, 1.0)]


@pytest.mark.parametrize(
    ("clock_ms", "outcome"), [(45_000, "pending"), (45_001, "fired")]
)
def test_timer_fires_only_after_watermark_passes_deadline(spark, clock_ms, outcome):
    events = archive(spark, [Event("u", 10_000), Event("other", clock_ms)])

    assert rows(timers.compute_timer_outcomes(events))[0] == (
        0,
        "u",
        40_000,
        outcome,
        False,
    )


def test_out_of_order_event_resets_timer_to_earlier_deadline(spark):
    events = archive(
        spark, [Event("u", 10_000), Event("u", 8_000), Event("other", 99_000)]
    )

    assert rows(timers.compute_timer_outcomes(events))[:2] == [
        (0, "u", 40_000, "cancelled", False),
        (1, "u", 38_000, "fired", True),
    ]
    assert rows(timers.find_timeout_mismatches(events)) == [
        ("u", 38_000, "spurious"),
        ("u", 40_000, "missed"),
    ]


def test_single_user_timers_are_cancelled_before_watermark_advances(spark):
    events = archive(spark, [Event("u", hour * 3_600_000) for hour in range(3)])

    assert rows(timers.find_fired_timers(events)) == []
    assert len(rows(sessions.find_inactivity_gaps(events))) == 3
