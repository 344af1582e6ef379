"""Tests comparing reports on a small dataset with hand-calculated results.

``bot`` clicks eleven times in one second on Monday and once more on Tuesday. ``ann`` opens the
list and item pages on Monday, is idle for just over the session gap, and returns a week later. One
of ann's clicks is duplicated, and the duplicate arrives last. The malformed payloads are synthetic.
"""

from datetime import date

import pyarrow.parquet as pq
import pytest

from clicktide import schemas
from clicktide.plans.catalog import QUERIES
from clicktide.settings import DAY_MS
from tests.support import T0, Event, rows, table

MONDAY = date(2025, 3, 17)
TUESDAY = date(2025, 3, 18)
NEXT_MONDAY = date(2025, 3, 24)

ARCHIVE = [
    *[Event("bot", T0 + 100 * n, "click", "item", f"b{n}") for n in range(11)],
    Event("ann", T0 + 20_000, "click", "list", "shared"),
    Event("ann", T0 + 65_001, "scroll", None, "a2"),
    Event("ann", T0 + 35_000, "click", "item", "a1"),
    Event(None, T0, "click", "list", "shared"),
    Event("ann", T0 + 7 * DAY_MS, "click", "list", "a3"),
    Event("bot", T0 + DAY_MS, "click", "item", "b11"),
    Event("ann", T0 + 20_000, "click", "list", "shared"),
]
ZERO_TIMESTAMP_PAYLOAD = Event("ann", 0).payload()
TOPIC = [
    (0, "ann", ZERO_TIMESTAMP_PAYLOAD),
    (0, "ann", "{}"),
    (0, "ann", "{"),
    (0, "bot", ZERO_TIMESTAMP_PAYLOAD),
    (0, None, None),
    (1, None, '{"userId":"é","timestamp":5}'),
]
VERDICTS = [
    (1, "bot", "automated", T0 + 1),
    (2, "bot", "human", T0),
    (3, "bot", "unclear", T0 + 2),
]

EXPECTED = {
    "page_clicks_without_bursts": [
        (MONDAY, "item", "item", 11, 1, 1),
        (MONDAY, "list", None, 0, 2, 1),
        (TUESDAY, "item", "item", 0, 1, 1),
        (NEXT_MONDAY, "list", None, 0, 1, 1),
    ],
    "daily_session_summary": [
        (MONDAY, False, 2, 1, 1, 0, 2.0),
        (MONDAY, True, 1, 1, 0, 1_000, 11.0),
        (TUESDAY, False, 1, 1, 1, 0, 1.0),
        (NEXT_MONDAY, False, 1, 1, 1, 0, 1.0),
    ],
    "watermark_delay_sweep": [
        *[(delay_ms, 3, 2, 1, 3 / 17) for delay_ms in (0, 1_000, 5_000)],
        *[(delay_ms, 2, 2, 1, 2 / 17) for delay_ms in (30_000, 120_000, 600_000)],
    ],
    "page_dwell_and_exits": [
        ("item", 13, 1_000, 2, 3, 3, 1.0),
        ("list", 3, 15_000, 2, 1, 2, 0.5),
    ],
    "user_activity_profile": [
        ("ann", 5, 4, T0 + 20_000, T0 + 7 * DAY_MS, 3, 0, 3, "list"),
        ("bot", 12, 12, T0, T0 + DAY_MS, 11, 6, 2, "item"),
    ],
    "active_users_rolling": [
        (MONDAY, 2, 2, 2),
        (TUESDAY, 1, 2, 0),
        (NEXT_MONDAY, 1, 2, 0),
    ],
    "retention_cohorts": [
        (MONDAY, 0, 2, 2, 1.0),
        (MONDAY, 1, 2, 1, 0.5),
        (MONDAY, 7, 2, 1, 0.5),
    ],
    "burst_threshold_sweep": [
        (
            size_ms,
            threshold,
            *((size_ms // 5_000, 1, 1, 0) if threshold < 11 else (0, 0, 0, 0)),
        )
        for size_ms in (10_000, 30_000, 60_000)
        for threshold in (5, 10, 15, 20, 30)
    ],
    "deduplicated_events": [
        (seq, *event.fields(), 2 if seq == 11 else 1)
        for seq, event in enumerate(ARCHIVE[:-1])
    ],
    "event_id_collisions": [("shared", 3, 2, 1)],
    "strict_decode_stop_points": [(0, 2, "{", 2, 3), (1, None, None, 1, 0)],
    "topic_quality_report": [
        (0, T0, 5, 2, 1, 2, 1, 3, len(ZERO_TIMESTAMP_PAYLOAD)),
        (1, T0, 1, 0, 0, 0, 1, 0, 29),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tiny")
    table_specs = {
        "activity_archive": (
            schemas.ARCHIVE_SCHEMA,
            [(seq, *event.fields(), T0) for seq, event in enumerate(ARCHIVE)],
        ),
        "activity_topic": (
            schemas.TOPIC_SCHEMA,
            [(seq, *record, T0) for seq, record in enumerate(TOPIC)],
        ),
        "user_verdicts": (schemas.VERDICTS_SCHEMA, VERDICTS),
        "site_pages": (schemas.SITE_PAGES_SCHEMA, [("item", "item")]),
    }
    for name, spec in table_specs.items():
        pq.write_table(table(*spec), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_result(spark, tiny_dir, name):
    assert rows(QUERIES[name](spark, tiny_dir)) == EXPECTED[name]


def test_rollup_counts_distinct_users_at_every_grain(spark, tiny_dir):
    daily_counts = [
        (False, "click", 14, 2),
        (False, "scroll", 1, 1),
        (True, None, 15, 2),
    ]
    rollup = QUERIES["activity_count_rollup"](spark, tiny_dir)

    assert rows(rollup.where(f"window_start_ms < {T0 + DAY_MS}")) == [
        *[(grain, T0, *counts) for grain in ("day", "hour") for counts in daily_counts],
        ("minute", T0, False, "click", 14, 2),
        ("minute", T0, True, None, 14, 2),
        ("minute", T0 + 60_000, False, "scroll", 1, 1),
        ("minute", T0 + 60_000, True, None, 1, 1),
    ]
