"""Tests comparing approximate reports with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from clicktide.plans import estimates
from clicktide.plans.common_sql import (
    ARCHIVE_EVENTS,
    RECEIVED_MS,
    TIMED_TOPIC_EVENTS,
    TOPIC_EVENTS,
    floor_to,
    utc_date,
)
from clicktide.streaming import live_tables
from tests.support import T0, Event, StreamHarness, rows, run_sql

RECEIVED_HOUR = floor_to(RECEIVED_MS, 3_600_000)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir: str, sql: str, key_size: int = 2) -> dict[tuple, tuple]:
    result_rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:key_size]: row[key_size:] for row in result_rows}


def assert_distinct_counts_are_close(actual: list[tuple], expected: dict) -> None:
    assert [row[:2] for row in actual] == sorted(expected)
    for *key, event_count, estimate in actual:
        exact_event_count, exact_user_count = expected[tuple(key)]
        assert event_count == exact_event_count
        assert abs(estimate - exact_user_count) <= max(2, 0.05 * exact_user_count)


def assert_ranks_are_close(
    actual: list[tuple], expected: dict, percentiles: tuple
) -> None:
    assert [row[:-2] for row in actual] == sorted(
        (*key, p) for key in expected for p in percentiles
    )
    for *key, percentile, count, estimate in actual:
        (values,) = expected[tuple(key)]
        assert count == len(values)
        assert estimate in values
        assert bisect_left(values, estimate) / count <= percentile / 100 + 0.005
        assert bisect_right(values, estimate) / count >= percentile / 100 - 0.005


def test_active_users_are_within_five_percent(spark, data_dir):
    window_start_exprs = {
        "hour": floor_to("event_time_ms", 3_600_000),
        "day": floor_to("event_time_ms", 86_400_000),
        "all": "0 * event_time_ms",
    }
    sql = f"WITH {ARCHIVE_EVENTS} " + " UNION ALL ".join(
        f"SELECT '{grain}', {start}, count(*), count(DISTINCT user_id) FROM used GROUP BY 2"
        for grain, start in window_start_exprs.items()
    )

    actual = rows(estimates.approx_active_users(spark, data_dir))
    assert_distinct_counts_are_close(actual, exact(data_dir, sql))


def test_weekly_reach_is_within_five_percent(spark, data_dir):
    sql = f"""
        WITH {ARCHIVE_EVENTS}, dated AS (SELECT *, {utc_date("event_time_ms")} AS day FROM used)
        SELECT page_id, d.day, count(*), count(DISTINCT user_id)
        FROM (SELECT DISTINCT page_id, day FROM dated) d JOIN dated e USING (page_id)
        WHERE e.day BETWEEN d.day - 6 AND d.day GROUP BY ALL"""

    actual = rows(estimates.approx_weekly_page_reach(spark, data_dir))
    assert_distinct_counts_are_close(actual, exact(data_dir, sql))


def test_event_gap_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""
        WITH {ARCHIVE_EVENTS}, gaps AS (
            SELECT page_id, lead(event_time_ms) OVER (
                PARTITION BY user_id ORDER BY event_time_ms, arrival_seq) - event_time_ms AS gap
            FROM used)
        SELECT coalesce(page_section, 'unknown'), list(gap ORDER BY gap)
        FROM gaps LEFT JOIN site_pages USING (page_id) WHERE gap IS NOT NULL GROUP BY ALL"""

    actual = rows(estimates.approx_event_gap_quantiles(spark, data_dir))
    assert_ranks_are_close(
        actual, exact(data_dir, sql, key_size=1), (50, 75, 90, 95, 99)
    )


def test_arrival_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""
        WITH {TIMED_TOPIC_EVENTS}
        SELECT topic_partition, {RECEIVED_HOUR}, list_sort(list({RECEIVED_MS} - event_time_ms))
        FROM used GROUP BY ALL"""

    actual = rows(estimates.approx_arrival_delay_quantiles(spark, data_dir))
    assert_ranks_are_close(actual, exact(data_dir, sql), (50, 90, 95, 99))


def test_heavy_hitters_include_frequent_users_and_exclude_infrequent_users(
    spark, data_dir
):
    sql = f"""
        WITH {TOPIC_EVENTS}, timed AS (SELECT *, {RECEIVED_HOUR} AS hour FROM used)
        SELECT hour, user_id, count(*), (sum(count(*)) OVER (PARTITION BY hour))::BIGINT
        FROM timed GROUP BY hour, user_id"""
    expected = exact(data_dir, sql)

    actual = {
        row[:2]: row[2:] for row in rows(estimates.approx_heavy_users(spark, data_dir))
    }
    assert actual.keys() >= {
        key for key, (count, total) in expected.items() if count >= total / 500
    }
    for key, (estimate, hourly_total) in actual.items():
        count, total = expected[key]
        assert hourly_total == total
        assert count >= total / 1_000
        assert abs(estimate - count) <= total / 1_000


def test_hourly_summary_stays_bounded_and_accurate_across_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    capacity = 10
    totals = Counter()
    for batch in range(3):
        users = (
            ["heavy"] * 40
            + ["late"] * 45 * batch
            + [f"{batch}-{n % 30}" for n in range(90)]
        )
        totals.update(users)
        harness.deliver(*[Event(user, T0) for user in users])
        harness.run(live_tables.start_heavy_users, capacity=capacity)
        harness.lose_last_commit()

    (summary,) = (
        live_tables.open_hourly_summary_table(spark, harness.job.output)
        .read()
        .collect()
    )
    assert len(summary.counters) <= capacity
    actual = rows(live_tables.read_heavy_users(spark, harness.job.output, capacity))
    assert [user for _, user, _, _ in actual] == ["heavy", "late"]
    for _, user, estimate, hourly_total in actual:
        assert hourly_total == totals.total()
        assert 0 <= totals[user] - estimate <= hourly_total / capacity
