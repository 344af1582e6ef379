import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from clicktide.operators import timeline
from clicktide.operators.slicing import SLICE_COLUMN, slice_heavy_keys
from clicktide.operators.timeline import Timeline
from tests.support import create_df, rows

SCHEMA = "key string, time bigint, seq bigint, value bigint"


def generate_skewed_rows(count: int = 900, times=range(-40, 40)) -> list[tuple]:
    """Generate rows where two thirds share a hot key and half of those also share a timestamp."""
    rng = random.Random(0)

    def pick_key_and_time(seq: int) -> tuple:
        random_time = rng.choice(times)
        return [
            ("hot", times[7]),
            ("hot", random_time),
            (f"k{rng.randrange(60)}", random_time),
        ][seq % 3]

    records = [
        (*pick_key_and_time(seq), seq**3, rng.choice([None, *range(9)]))
        for seq in range(count)
    ]
    return rng.sample(records, count)


def reference_scan(group: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(group, key=lambda row: row[1:3])
    values = [row[3] for row in sorted_rows]
    running_sums = list(accumulate(value or 0 for value in values))
    padded = [None, *values, None]
    return [
        (
            row[2],
            padded[n],
            padded[n + 2],
            running_sums[n],
            max(set(values[:n]) - {None}, default=None),
            min(set(values[n:]) - {None}, default=None),
        )
        for n, row in enumerate(sorted_rows)
    ]


@pytest.mark.parametrize(
    ("keys", "values"),
    [
        pytest.param(["key"], generate_skewed_rows(), id="per key"),
        pytest.param([], generate_skewed_rows(), id="whole table"),
        pytest.param(["key"], generate_skewed_rows(9), id="too small to cut"),
        pytest.param(
            ["key"],
            generate_skewed_rows(times=range(2**62, 2**62 + 40)),
            id="beyond doubles",
        ),
        pytest.param(["key"], [], id="empty"),
    ],
)
def test_scans_match_sequential_reference(spark, keys, values):
    scans = {
        "before": timeline.lag_scan("value"),
        "after": timeline.lead_scan("value"),
        "total": timeline.running_sum_scan(F.zeroifnull("value")),
        "highest": timeline.preceding_max_scan("value"),
        "lowest": timeline.suffix_min_scan("value"),
    }
    scanned = Timeline.of(create_df(spark, SCHEMA, values), keys, ["time", "seq"]).scan(
        **scans
    )

    groups = {}
    for row in values:
        groups.setdefault(row[: len(keys)], []).append(row)
    expected = [row for group in groups.values() for row in reference_scan(group)]
    assert rows(scanned.rows, "seq", *scans) == sorted(expected)


def test_scan_skips_slices_emptied_by_filter(spark):
    records = [("hot", seq, seq, seq) for seq in range(400)]
    scanned = (
        Timeline.of(create_df(spark, SCHEMA, records), ["key"], ["seq"])
        .where(F.col("value").isin(3, 200, 399))
        .scan(before=timeline.lag_scan("value"))
    )

    assert rows(scanned.rows, "value", "before") == [(3, None), (200, 3), (399, 200)]


def test_hot_key_is_split_into_small_slices_despite_duplicate_timestamps(spark):
    sliced = slice_heavy_keys(
        create_df(spark, SCHEMA, generate_skewed_rows(9_000)), ["key"], ["time", "seq"]
    )
    slice_sizes = rows(sliced.groupBy("key", SLICE_COLUMN).count())

    assert sum(size for _, _, size in slice_sizes) == 9_000
    assert max(size for _, _, size in slice_sizes) < 900
    assert {key for key, slice_id, _ in slice_sizes if slice_id is not None} == {"hot"}


def test_keys_are_not_sliced_without_skew(spark):
    records = [(f"k{seq}", seq, seq, 0) for seq in range(1_000)]

    assert slice_heavy_keys(create_df(spark, SCHEMA, records), ["key"], ["seq"]) is None
