from datetime import date

import pytest

from clicktide.functions.time import utc_date
from clicktide.operators import counts
from clicktide.operators.lateness import filter_closed
from clicktide.settings import DAY_MS, MINUTE_MS
from tests.support import T0, Event, archive, rows


def test_event_type_filter_requires_exact_match(spark):
    event_types = ["click", "Click", " click", "dblclick", None]
    events = archive(spark, [Event("u", 0, event_type) for event_type in event_types])

    assert rows(counts.filter_by_event_type(events, "click"), "arrival_seq") == [(0,)]


def test_running_counts_use_arrival_order_not_event_time(spark):
    events = archive(
        spark, [Event("a", 9), Event("b", 5), Event("a", 1), Event("a", 1)]
    )

    actual = rows(counts.with_running_counts(events), "arrival_seq", "event_count")
    assert actual == [(0, 1), (1, 1), (2, 2), (3, 3)]


def test_tumbling_windows_are_half_open_including_before_epoch(spark):
    events = archive(spark, [Event("u", time) for time in (-1, 0, 59_999, 60_000)])

    assert rows(counts.count_tumbling_windows(events)) == [
        ("u", -60_000, 0, 1),
        ("u", 0, 60_000, 2),
        ("u", 60_000, 120_000, 1),
    ]


@pytest.mark.parametrize(
    ("latest_ms", "closed"), [(64_999, []), (65_000, [("u", 0, 60_000, 1)])]
)
def test_window_closes_five_seconds_after_its_end(spark, latest_ms, closed):
    events = archive(spark, [Event("u", 10), Event("other", latest_ms)])

    assert (
        rows(
            filter_closed(
                counts.count_tumbling_windows(events), "window_end_ms", events
            )
        )
        == closed
    )


def test_utc_date_ignores_session_time_zone(spark):
    events = archive(spark, [Event("u", time) for time in (-1, T0 - 1, T0)])

    dates = rows(events.select(utc_date("event_time_ms")))
    assert dates == [(date(1969, 12, 31),), (date(2025, 3, 16),), (date(2025, 3, 17),)]


def test_top_users_break_ties_by_id_and_report_share_of_hourly_total(spark):
    events = archive(spark, [Event(user, 0) for user in "ccba"])

    ranked = rows(counts.rank_top_users_per_hour(events, top=2))
    assert ranked == [(0, 1, "c", 2, 0.5), (0, 2, "a", 1, 0.25)]


def test_rate_spike_baseline_covers_exactly_the_trailing_week(spark):
    def make_user_events(user_id: str, spike_ms: int, spike_size: int) -> list[Event]:
        return [Event(user_id, n * MINUTE_MS) for n in range(5)] + [
            Event(user_id, spike_ms)
        ] * spike_size

    week = 7 * DAY_MS
    events = (
        make_user_events("spike", week, 4)
        + make_user_events("mild", week, 3)
        + make_user_events("stale", week + MINUTE_MS, 4)
    )

    assert rows(counts.detect_rate_spikes(archive(spark, events))) == [
        ("spike", week, 4, 5, 5, 4.0)
    ]


def test_window_duration_must_be_positive(spark):
    with pytest.raises(ValueError, match="window_ms must be positive"):
        counts.count_tumbling_windows(archive(spark, []), window_ms=0)
