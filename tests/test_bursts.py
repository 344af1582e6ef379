import random
from collections import Counter
from itertools import pairwise

import pytest

from clicktide.operators import bursts, components, rings
from clicktide.settings import BurstRule
from tests.support import Event, archive, create_df, rows


def test_flags_all_overlapping_windows_only_above_click_threshold(spark):
    events = [Event("eleven", 31_000)] * 11 + [Event("ten", 31_000)] * 10
    events.append(Event("ten", 31_000, "scroll"))

    assert rows(bursts.detect_burst_windows(archive(spark, events))) == [
        ("eleven", start, start + 30_000, 11) for start in range(5_000, 35_000, 5_000)
    ]


@pytest.mark.parametrize(
    ("window_ms", "slide_ms"), [(30, 5), (7, 7), (9, 3), (40, 2), (70, 10)]
)
def test_sliding_window_counts_match_brute_force(spark, window_ms, slide_ms):
    rng = random.Random(window_ms)
    events = [Event(rng.choice("ab"), rng.randint(-200, 200)) for _ in range(60)]
    expected = Counter(
        (event.user, start, start + window_ms)
        for event in events
        for start in range(event.time - window_ms + 1, event.time + 1)
        if start % slide_ms == 0
    )

    counts_df = bursts.sliding_click_counts(
        archive(spark, events), BurstRule(window_ms, slide_ms)
    )
    assert rows(counts_df) == sorted(
        (*window, count) for window, count in expected.items()
    )


def test_burst_rule_requires_window_to_be_multiple_of_slide():
    with pytest.raises(ValueError, match="multiple of slide_ms"):
        BurstRule(window_ms=30, slide_ms=7)


def test_adjacent_windows_merge_into_one_episode(spark):
    events = [Event("u", time) for time in (25_000, 80_000, 140_000) for _ in range(11)]
    events += [Event("u", 110_000), Event("u", 170_000)]

    episodes_df = bursts.burst_episodes(archive(spark, events))
    assert rows(episodes_df) == [
        ("u", 0, 110_000, 12, 11, 22),
        ("u", 115_000, 170_000, 6, 11, 11),
    ]


def test_suppressed_alerts_do_not_extend_cooldown(spark):
    rng = random.Random(0)
    starts = {user: sorted(rng.sample(range(100_000), 12_000)) for user in "ab"}
    schema = "user_id string, window_start_ms bigint, click_count bigint"
    flagged_df = create_df(
        spark, schema, [(user, start, 11) for user in starts for start in starts[user]]
    )
    expected = []
    for user, user_starts in starts.items():
        for start in user_starts:
            if expected and expected[-1][0] == user and start < expected[-1][1] + 300:
                expected[-1][3] += 1
            else:
                expected.append([user, start, 11, 0])

    assert rows(bursts.apply_cooldown(flagged_df, cooldown_ms=300)) == [
        tuple(alert) for alert in expected
    ]


def test_trailing_window_detects_burst_missed_by_sliding_windows(spark):
    events = [Event("u", 4_000)] * 10 + [Event("u", 33_999)]
    events += [Event("v", 4_000)] * 10 + [Event("v", 34_000)]

    assert rows(bursts.detect_burst_windows(archive(spark, events))) == []
    assert rows(bursts.detect_trailing_bursts(archive(spark, events))) == [
        (10, "u", 33_999, 11, False)
    ]


def test_rings_link_users_transitively_and_exclude_isolated_users(spark):
    burst_specs = [("c", 0, "x"), ("b", 0, "x"), ("b", 60_000, "y"), ("a", 60_000, "y")]
    burst_specs += [("loner", 120_000, "x"), ("no", 0, None), ("page", 0, None)]
    events = [
        Event(user, time, page=page)
        for user, time, page in burst_specs
        for _ in range(11)
    ]

    assert rows(rings.detect_burst_rings(archive(spark, events))) == [
        (user, "a", 3) for user in "abc"
    ]


def test_long_shuffled_chains_each_form_one_connected_component(spark):
    nodes = random.Random(0).sample(range(400), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]

    components_df = components.connected_components(
        create_df(spark, "high int, low int", edges)
    )
    assert rows(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )
