"""Tests that queries handle extreme timestamps, since producers can send any int64 value."""

import pyarrow.parquet as pq
import pytest

from clicktide import schemas
from clicktide.plans.catalog import QUERIES
from tests.support import T0, Event, rows, table

EARLIEST, LATEST = -(2**63), 2**63 - 1
TIMES = [EARLIEST, EARLIEST + 1, T0, LATEST - 40_000, LATEST, T0 + 1, EARLIEST]

TOPIC_QUERIES = """
    all_jobs_message_log all_jobs_by_slowest_partition minute_count_hourly_restarts
    session_timeout_hourly_restarts running_count_with_expiry stream_minute_counts_late_updates
    stream_jobs_quarantine stream_open_sessions stream_abandoned_baskets stream_payments_after_burst
    decode_events rejected_records strict_decode_stop_points topic_quality_report topic_landing_job
    quarantine_recovery_job assigned_record_times approx_arrival_delay_quantiles approx_heavy_users
    stream_running_count_from_archive
""".split()
ARCHIVE_QUERIES = """
    tumbling_user_counts sliding_click_counts click_burst_flags session_timeouts user_sessions
    session_timer_outcomes late_event_audit watermark_delay_sweep page_transitions top_page_paths
    user_rate_spikes burst_episodes burst_alerts_with_cooldown trailing_click_bursts
    burst_threshold_sweep page_clicks_without_bursts concurrent_sessions daily_session_summary
    user_behaviour_clusters session_end_model
""".split()


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory) -> str:
    """Write eleven payment-page clicks per timestamp, with the groups received a minute apart."""
    data_dir = tmp_path_factory.mktemp("extreme")
    arrivals = [
        (11 * minute + n, Event("u", time, page="pay", id=str(n)), T0 + 60_000 * minute)
        for minute, time in enumerate(TIMES)
        for n in range(11)
    ]
    table_specs = {
        "activity_topic": (
            schemas.TOPIC_SCHEMA,
            [
                (seq, 0, "u", event.payload(), received_ms)
                for seq, event, received_ms in arrivals
            ],
        ),
        "activity_archive": (
            schemas.ARCHIVE_SCHEMA,
            [
                (seq, *event.fields(), received_ms)
                for seq, event, received_ms in arrivals
            ],
        ),
        "site_pages": (schemas.SITE_PAGES_SCHEMA, [("pay", "payment")]),
        "user_verdicts": (schemas.VERDICTS_SCHEMA, [(1, "u", "human", T0)]),
    }
    for name, spec in table_specs.items():
        pq.write_table(table(*spec), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", [*TOPIC_QUERIES, *ARCHIVE_QUERIES])
def test_query_completes_with_extreme_timestamps(spark, extreme_dir, name):
    QUERIES[name](spark, extreme_dir).write.format("noop").mode("append").save()


def test_only_events_arriving_after_max_timestamp_are_late(spark, extreme_dir):
    assert rows(QUERIES["partition_watermark_lag"](spark, extreme_dir)) == [
        (0, 77, 22, 22)
    ]
    assert rows(QUERIES["late_click_window_losses"](spark, extreme_dir)) == [
        ("u", start, 11, 11, False) for start in range(T0 - 25_000, T0 + 1, 5_000)
    ]


def test_watermark_and_lag_are_clamped_to_int64_range(spark, extreme_dir):
    progress = QUERIES["watermark_progress"](spark, extreme_dir)
    actual = [
        row[1:] for row in rows(progress, "minute_start_ms", "watermark_ms", "lag_ms")
    ]

    assert actual[0] == (EARLIEST, LATEST)
    assert actual[-1] == (LATEST - 5_000, T0 + 420_000 - (LATEST - 5_000))
