import random

import pytest

from clicktide import schemas
from clicktide.functions.time import floor_ms
from clicktide.operators import lateness
from clicktide.operators.decoding import decode_records
from tests.support import Event, archive, create_df, get_physical_plan, rows


def test_event_is_late_only_after_its_window_closes(spark):
    event_times = [1_000, 64_999, 2_000, 65_000, 3_000, 60_000]
    late_events = lateness.late_events(
        archive(spark, [Event("u", time) for time in event_times])
    )

    assert rows(late_events, "arrival_seq", "window_end_ms", "watermark_ms") == [
        (4, 60_000, 60_000)
    ]


def test_click_can_be_late_for_subset_of_sliding_windows(spark):
    events = [Event("u", 3_000)] * 10 + [
        Event("other", 15_000, "scroll"),
        Event("u", 3_000),
    ]

    assert rows(lateness.compute_late_click_losses(archive(spark, events))) == [
        ("u", -25_000, 10, 1, True),
        ("u", -20_000, 10, 1, True),
    ]


@pytest.mark.parametrize(("max_values", "is_broadcast"), [(10**6, True), (10, False)])
def test_coarse_clock_crosses_same_thresholds_as_exact_clock(
    spark, max_values, is_broadcast
):
    rng = random.Random(0)
    offsets_ms = [10, 13, 27, 60]
    event_times = [n - 100 + rng.choice([0, 0, 9, -15, -70]) for n in range(400)]
    events = archive(spark, [Event("u", time) for time in event_times])

    events_with_clock = lateness.with_coarse_clock(
        events, 10, offsets_ms, max_values=max_values
    )
    pane_start = floor_ms("event_time_ms", 10)
    closed_flags = [
        lateness.is_closed(pane_start, "clock_ms", offset_ms)
        for offset_ms in offsets_ms
    ]

    assert ("Broadcast" in get_physical_plan(events_with_clock)) == is_broadcast
    assert rows(events_with_clock.select("arrival_seq", *closed_flags)) == [
        (
            seq,
            *[
                any(
                    prior_time >= time // 10 * 10 + offset_ms
                    for prior_time in event_times[:seq]
                )
                for offset_ms in offsets_ms
            ],
        )
        for seq, time in enumerate(event_times)
    ]


def test_stalled_partition_drops_more_events_under_fastest_partition_watermark(spark):
    arrivals = [
        (0, 1_000),
        (1, 1_000),
        (0, 70_000),
        (1, 2_000),
        (1, 70_000),
        (1, 3_000),
    ]
    schema = "arrival_seq bigint, topic_partition int, event_time_ms bigint"
    events = create_df(
        spark, schema, [(seq, *arrival) for seq, arrival in enumerate(arrivals)]
    )

    assert rows(lateness.compute_partition_lag(events)) == [(0, 2, 0, 0), (1, 4, 2, 1)]


def test_ingestion_time_fallback_for_malformed_record_advances_watermark(spark):
    # The second payload is intentionally malformed.
    payloads = [Event("u", 10_000).payload(), "{", Event("u", 11_000).payload()]
    records = [(seq, 0, None, payload, 900_000) for seq, payload in enumerate(payloads)]

    assigned_times = lateness.assign_record_times(
        decode_records(create_df(spark, schemas.TOPIC_SCHEMA, records))
    )
    assert rows(assigned_times) == [
        (0, 10_000, False, 4_999),
        (1, 900_000, True, 894_999),
        (2, 11_000, False, 894_999),
    ]
