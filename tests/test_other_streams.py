"""Test restarts, watermarks and state for streaming jobs other than the four core jobs."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clicktide import schemas
from clicktide.plans import ingest_sql, streams_sql
from clicktide.plans.common_sql import DECODED
from clicktide.settings import MINUTE_MS
from clicktide.sources import tables
from clicktide.streaming import (
    landing,
    live_tables,
    running_counts,
    shopping,
    timeouts,
    watermarked,
    window_counts,
)
from clicktide.streaming.batches import read_output, read_quarantine
from tests.support import (
    T0,
    Event,
    StreamHarness,
    assert_same_rows,
    create_df,
    rows,
    run_sql,
)

# Reorder the edge-case topic within the watermark delay, so no batch boundary makes an event late.
BOUNDED_DELAY_SQL = f"""
WITH {DECODED}
SELECT row_number() OVER (ORDER BY event_time_ms + arrival_seq * 7919 % 5000, arrival_seq)
    AS arrival_seq, topic_partition, message_key, payload, received_at
FROM decoded ORDER BY 1"""
ARRIVAL_ORDER_SQL = "FROM activity_topic ORDER BY arrival_seq"


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def check_restarts(rig, awkward_dir):
    """Process the topic in two runs with a simulated crash between them, then compare with batch SQL."""
    for name in ("site_pages.parquet", "activity_archive.parquet"):
        pq.write_table(pq.read_table(Path(awkward_dir, name)), rig.folder / name)

    def check(
        start_job, sql, topic_sql=ARRIVAL_ORDER_SQL, read=read_output, **job_kwargs
    ):
        records = run_sql(awkward_dir, topic_sql)
        rig.deliver_table(records[:800])
        rig.run(start_job, **job_kwargs)
        rig.lose_last_commit()
        rig.deliver_table(records[800:])
        rig.run(start_job, **job_kwargs)
        assert_same_rows(read(rig.spark, rig.job.output), run_sql(rig.folder, sql))
        if start_job is not landing.start_landing:
            quarantined = read_quarantine(rig.spark, rig.job).drop("received_at")
            assert_same_rows(
                quarantined, run_sql(rig.folder, ingest_sql.REJECTED_RECORDS)
            )

    return check


@pytest.fixture
def shop_pages(spark):
    return create_df(
        spark, schemas.SITE_PAGES_SCHEMA, [("cart", "basket"), ("pay", "payment")]
    )


@pytest.mark.parametrize(
    ("start_job", "sql"),
    [
        (timeouts.start_closed_sessions, streams_sql.STREAM_CLOSED_SESSIONS),
        (
            window_counts.start_retry_free_alerts,
            streams_sql.STREAM_RETRY_FREE_CLICK_ALERTS,
        ),
    ],
    ids=["closed sessions", "retry-free alerts"],
)
def test_watermarked_jobs_resume(check_restarts, start_job, sql):
    check_restarts(start_job, sql, BOUNDED_DELAY_SQL)


@pytest.mark.parametrize(
    ("start_job", "sql"),
    [
        (watermarked.start_section_traffic, streams_sql.STREAM_SECTION_TRAFFIC),
        (shopping.start_abandoned_baskets, streams_sql.STREAM_ABANDONED_BASKETS),
        (shopping.start_payments_after_burst, streams_sql.STREAM_PAYMENTS_AFTER_BURST),
    ],
    ids=["section traffic", "abandoned baskets", "payments after a burst"],
)
def test_site_section_jobs_resume(spark, awkward_dir, check_restarts, start_job, sql):
    check_restarts(
        start_job, sql, BOUNDED_DELAY_SQL, pages=tables.site_pages(spark, awkward_dir)
    )


def test_expiring_counts_resume(check_restarts):
    check_restarts(
        running_counts.start_expiring_count, streams_sql.RUNNING_COUNT_WITH_EXPIRY
    )


def test_archived_counts_are_applied_once(spark, awkward_dir, check_restarts):
    check_restarts(
        running_counts.start_running_count,
        streams_sql.STREAM_RUNNING_COUNT_FROM_ARCHIVE,
        read=lambda spark, folder: read_output(spark, folder).drop("message"),
        history=tables.archive(spark, awkward_dir),
    )


def test_user_state_upsert_is_idempotent_on_batch_replay(check_restarts):
    check_restarts(
        live_tables.start_user_state,
        streams_sql.STREAM_USER_STATE_UPSERT,
        read=lambda spark, folder: live_tables.open_user_state_table(
            spark, folder
        ).read(),
    )


def test_live_counts_are_idempotent_on_batch_replay(check_restarts):
    check_restarts(
        live_tables.start_live_counts,
        streams_sql.STREAM_MINUTE_COUNTS_LATE_UPDATES,
        read=lambda spark, folder: live_tables.open_live_counts_table(
            spark, folder
        ).read(),
    )


def test_landing_is_idempotent_on_batch_replay(rig, check_restarts):
    sql = ingest_sql.TOPIC_LANDING_JOB
    check_restarts(landing.start_landing, sql, read=landing.landing_inventory)

    for destination, sql in [
        (landing.EVENTS, ingest_sql.DECODE_EVENTS),
        (landing.QUARANTINE, ingest_sql.REJECTED_RECORDS),
    ]:
        expected = run_sql(rig.folder, sql)
        landed = landing.read_landed(rig.spark, rig.job.output, destination)
        assert_same_rows(landed.select(expected.column_names), expected)


def test_landing_accepts_out_of_range_event_times(rig):
    times = [-(2**63), -(10**14), 10**15, 2**63 - 1]
    rig.deliver(*[Event("u", time) for time in times])
    rig.run(landing.start_landing)

    landed = landing.read_landed(rig.spark, rig.job.output)
    assert rows(landed, "event_time_ms") == [(time,) for time in times]
    inventory = landing.landing_inventory(rig.spark, rig.job.output)
    assert rows(inventory.selectExpr("sum(row_count)")) == [(4,)]


def test_count_resets_and_state_is_evicted_when_ttl_is_exceeded(rig):
    ttl_ms = 30 * MINUTE_MS
    rig.deliver(Event("u", 0), Event("gone", 0), received_ms=T0)
    rig.deliver(Event("u", 0), received_ms=T0 + ttl_ms)
    rig.run(running_counts.start_expiring_count, sweep_after=2)
    rig.deliver(Event("u", 0), received_ms=T0 + 2 * ttl_ms + 1)
    rig.run(running_counts.start_expiring_count, sweep_after=2)
    rig.lose_last_commit()
    rig.run(running_counts.start_expiring_count, sweep_after=2)

    assert rows(rig.output()) == [(0, "u", 1), (1, "gone", 1), (2, "u", 2), (3, "u", 1)]
    assert rows(
        running_counts.expiring_counts_table(rig.spark, rig.job).read(), "user_id"
    ) == [("u",)]


@pytest.mark.parametrize("cuts", [{2}, {0, 2}, {1, 2}, {0, 1, 2}], ids=str)
def test_lagging_partition_keeps_counts_regardless_of_batch_boundaries(rig, cuts):
    for seq, (user, minute, partition) in enumerate(
        [("u", 0, 0), ("v", 36, 1), ("u", 29, 0)]
    ):
        rig.deliver(
            Event(user, 0), received_ms=T0 + minute * MINUTE_MS, partition=partition
        )
        if seq in cuts:
            rig.run(running_counts.start_expiring_count, sweep_after=2)

    assert rows(rig.output()) == [(0, "u", 1), (1, "v", 1), (2, "u", 2)]


def test_event_behind_slowest_partition_is_reported_as_late(rig):
    for user, minute in [("u", 0), ("v", 36), ("u", 29)]:
        rig.deliver(Event(user, 0), received_ms=T0 + minute * MINUTE_MS)
        rig.run(running_counts.start_expiring_count, sweep_after=2)

    assert rows(read_output(rig.spark, rig.job.untimely), "arrival_seq", "user_id") == [
        (2, "u")
    ]


@pytest.mark.parametrize(
    "start_job",
    [
        live_tables.start_user_state,
        live_tables.start_live_counts,
        running_counts.start_expiring_count,
    ],
)
def test_batch_writes_only_updated_users(rig, start_job):
    rig.deliver(*[Event(user, T0) for user in "abc"])
    rig.run(start_job)
    rig.deliver(Event("b", T0))
    rig.run(start_job)

    (written_dir,) = rig.folder.rglob("versions-*1/*/")
    assert pq.read_table(written_dir)["user_id"].to_pylist() == ["b"]


def test_nanosecond_timestamps_are_windowed_without_precision_loss(rig):
    start = T0 * 10**6
    rig.deliver(
        Event("u", start + 1), Event("u", start + MINUTE_MS), Event("u", 2**63 - 1)
    )
    rig.run(live_tables.start_live_counts)

    windows = rows(
        live_tables.open_live_counts_table(rig.spark, rig.job.output).read(),
        "window_start_ms",
    )
    assert windows == [
        (start,),
        (start + MINUTE_MS,),
        ((2**63 - 1) // MINUTE_MS * MINUTE_MS,),
    ]


def test_out_of_range_event_time_is_reported_without_closing_sessions(rig):
    rig.deliver(Event("u", T0), Event("broken", T0 * 10**6))
    rig.run(timeouts.start_closed_sessions)

    assert rows(rig.output()) == rows(read_quarantine(rig.spark, rig.job)) == []
    assert rows(read_output(rig.spark, rig.job.untimely), "event_time_ms") == [
        (T0 * 10**6,)
    ]


def test_open_sessions_are_readable_and_extend_backwards_after_restart(rig):
    rig.deliver(
        Event("done", T0),
        Event("u", T0 + 40_000, "scroll", "b"),
        Event("u", T0 + 39_000),
    )
    rig.run(timeouts.start_closed_sessions)
    rig.deliver(Event("u", T0 + 20_000))
    rig.run(timeouts.start_closed_sessions)

    assert rows(rig.output()) == [("done", T0, T0 + 30_000, 1, 1, "home")]
    open_sessions = timeouts.read_open_sessions(rig.spark, rig.job.checkpoint)
    assert rows(open_sessions) == [("u", T0 + 20_000, T0 + 70_000, 3, 2, "b")]


def test_late_click_is_counted_once_per_open_window(rig):
    clicks = [Event("u", T0, id=str(n)) for n in range(11)]
    rig.deliver(*clicks[:10], Event("other", T0 + 10_000))
    rig.run(window_counts.start_retry_free_alerts)
    rig.deliver(
        clicks[10], clicks[10], clicks[0], Event("other", T0 + 35_000, "scroll")
    )
    rig.run(window_counts.start_retry_free_alerts)

    window_starts = range(T0 - 20_000, T0 + 1, 5_000)
    assert rows(rig.output()) == [
        ("u", start, start + 30_000, 11) for start in window_starts
    ]
    assert rows(rig.carried("clicks", 1), "user_id") == [("other",)]


def test_scheduled_count_drops_only_events_in_previously_closed_windows(rig):
    rig.deliver(Event("u", 65_000), Event("u", 1_000))
    rig.run(watermarked.start_batch_window_count)
    rig.deliver(Event("u", 2_000), Event("u", 61_000), Event("u", 125_000))
    rig.run(watermarked.start_batch_window_count)

    assert rows(rig.output()) == [("u", 0, 60_000, 1), ("u", 60_000, 120_000, 2)]


def test_late_events_do_not_update_emitted_sessions(rig):
    rig.deliver(Event("u", 10_000), Event("other", 45_000))
    rig.run(timeouts.start_session_timeouts)
    rig.deliver(Event("u", 10_000), Event("u", 10_001), Event("other", 70_000))
    rig.run(timeouts.start_session_timeouts)

    assert rows(rig.output()) == [("u", 10_000, 40_000, 1), ("u", 10_001, 40_001, 1)]


def test_non_click_events_close_click_windows_and_retries_are_deduplicated(rig):
    clicks = [Event("u", T0, id=str(n)) for n in range(11)]
    retried_clicks = [Event("v", T0, id=str(n)) for n in range(10)]
    rig.deliver(*clicks, *retried_clicks)
    rig.run(window_counts.start_retry_free_alerts)
    rig.deliver(*retried_clicks, Event("other", T0 + 10_000, "scroll"))
    rig.run(window_counts.start_retry_free_alerts)

    assert rows(rig.output()) == [("u", T0 - 25_000, T0 + 5_000, 11)]


def test_basket_is_abandoned_unless_payment_follows_by_deadline(rig, shop_pages):
    payment_delays = {"at once": 0, "just in time": 300_000, "too late": 300_001}
    rig.deliver(
        *[Event(user, T0, page="cart") for user in payment_delays],
        *[
            Event(user, T0 + delay_ms, page="pay")
            for user, delay_ms in payment_delays.items()
        ],
        Event("not yet due", T0 + 1, page="cart"),
        Event("other", T0 + 305_001),
    )
    rig.run(shopping.start_abandoned_baskets, pages=shop_pages)

    assert rows(rig.output()) == [
        (user, T0, T0 + 300_000) for user in ("at once", "too late")
    ]


def test_payment_matches_alerts_within_five_minute_lookback(rig, shop_pages):
    payment_delays = [4_999, 5_000, 305_000, 305_001, 330_000, 330_001]
    rig.deliver(
        *[Event("u", T0 + delay_ms, "submit", "pay") for delay_ms in payment_delays],
        *[Event("u", T0)] * 11,
        Event("other", T0 + 335_001),
    )
    rig.run(shopping.start_payments_after_burst, pages=shop_pages)

    assert rows(rig.output(), "arrival_seq", "alert_count") == [
        (1, 1),
        (2, 6),
        (3, 5),
        (4, 1),
    ]


def test_sessions_time_out_by_wall_clock_when_topic_is_idle(rig):
    rig.deliver(Event("a", 5), Event("a", 9), Event("a", 9_000), Event("b", 8_000))
    timeouts.run_until_idle(rig.spark, replace(rig.job, trigger_ms=200), gap_ms=500)

    assert rows(rig.output()) == [
        ("a", 5, 509, 2, "event_time"),
        ("a", 9_000, 9_500, 1, "wall_clock"),
        ("b", 8_000, 8_500, 1, "wall_clock"),
    ]


def test_wall_clock_timeout_does_not_overflow_at_max_event_time(rig):
    rig.deliver(Event("u", -(2**63)), Event("u", 2**63 - 1))
    timeouts.run_until_idle(rig.spark, replace(rig.job, trigger_ms=200), gap_ms=500)

    closed_sessions = rows(rig.output(), "timeout_ms", "closed_by")
    assert closed_sessions == [(500 - 2**63, "event_time"), (2**63 - 1, "wall_clock")]


def test_wall_clock_timeouts_require_processing_time_trigger(rig):
    with pytest.raises(ValueError, match="keeps running"):
        timeouts.start_idle_timeouts(rig.spark, rig.job)
