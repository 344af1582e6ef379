"""Click burst detection: sliding-window click counts, the alert rule and derived reports.

Clicks are always pre-aggregated before the shuffle. Per-user time-series reports operate on
windows or on *panes*, the intervals between consecutive window starts. This limits even the most
active user to one row per slide, 17,280 a day by default.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.events import CLICK
from clicktide.functions.time import (
    add_ms,
    floor_ms,
    interval_index,
    utc_date,
    widen_to_decimal,
)
from clicktide.operators.counts import (
    filter_by_event_type,
    sum_between,
    sum_sliding_windows,
    with_window_bounds,
)
from clicktide.operators.enrichment import AUTOMATED, HUMAN, with_section
from clicktide.operators.slicing import salt_heavy_keys
from clicktide.settings import BURST_RULE, MINUTE_MS, BurstRule, require_positive

# Trailing counts are computed in blocks of this many window lengths.
_WINDOWS_PER_BLOCK = 20


def pane_start(rule: BurstRule) -> Column:
    """Return the start of the pane containing the event, aliased as ``pane_ms``."""
    return floor_ms("event_time_ms", rule.slide_ms).alias("pane_ms")


def count_clicks_per_pane(events: DataFrame, rule: BurstRule = BURST_RULE) -> DataFrame:
    """Count clicks per user and non-empty pane, as ``pane_clicks``."""
    clicks = filter_by_event_type(events, CLICK)
    return clicks.groupBy("user_id", pane_start(rule)).agg(
        F.count("*").alias("pane_clicks")
    )


def mark_burst_panes(panes: DataFrame, rule: BurstRule = BURST_RULE) -> DataFrame:
    """Add ``in_burst``: whether the pane has clicks and falls in a flagged window for its user.

    A flagged window stays flagged when shifted forward to its first non-empty pane, so only
    windows that start at one of the input panes need to be checked.
    """
    max_offset_ms = rule.window_ms - rule.slide_ms
    by_time = Window.partitionBy("user_id").orderBy(widen_to_decimal("pane_ms"))
    window_clicks = F.sum("pane_clicks").over(by_time.rangeBetween(0, max_offset_ms))
    max_clicks = F.max("window_clicks").over(by_time.rangeBetween(-max_offset_ms, 0))
    return (
        panes.withColumn("window_clicks", window_clicks)
        .withColumn(
            "in_burst", (F.col("pane_clicks") > 0) & (max_clicks > rule.threshold)
        )
        .drop("window_clicks")
    )


def sliding_click_counts(events: DataFrame, rule: BurstRule = BURST_RULE) -> DataFrame:
    """Return the ``click_count`` per user and non-empty sliding window."""
    counts = _count_window_clicks(events, rule.slide_ms, click_count=rule.window_ms)
    return with_window_bounds(counts, rule.window_ms, "click_count")


def detect_burst_windows(events: DataFrame, rule: BurstRule = BURST_RULE) -> DataFrame:
    """Return windows over the click threshold. One burst usually flags several overlapping ones."""
    return sliding_click_counts(events, rule).where(
        F.col("click_count") > rule.threshold
    )


def burst_episodes(events: DataFrame, rule: BurstRule = BURST_RULE) -> DataFrame:
    """Merge each user's overlapping or adjacent flagged windows into one row per episode."""
    start = F.col("window_start_ms")
    is_flagged = F.col("click_count") > rule.threshold
    by_time = Window.partitionBy("user_id").orderBy("window_start_ms")
    preceding_frame = by_time.rowsBetween(Window.unboundedPreceding, -1)
    running_frame = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered_until = F.col("covered_until_ms")
    starts_episode = is_flagged & (covered_until.isNull() | (start > covered_until))
    lengths_ms = {"click_count": rule.window_ms, "first_pane_clicks": rule.slide_ms}
    return (
        _count_window_clicks(events, rule.slide_ms, **lengths_ms)
        .where(is_flagged | (F.col("first_pane_clicks") > 0))
        .withColumn("flagged_end_ms", F.when(is_flagged, add_ms(start, rule.window_ms)))
        .withColumn("covered_until_ms", F.max("flagged_end_ms").over(preceding_frame))
        # Keep unflagged windows whose first pane is in an episode, so its clicks are counted.
        .where(is_flagged | (start < covered_until))
        .withColumn(
            "episode_start_ms", F.max(F.when(starts_episode, start)).over(running_frame)
        )
        .groupBy("user_id", "episode_start_ms")
        .agg(
            F.max("flagged_end_ms").alias("episode_end_ms"),
            F.count("flagged_end_ms").alias("window_count"),
            F.max("click_count").alias("peak_click_count"),
            F.sum("first_pane_clicks").alias("click_count"),
        )
    )


def apply_cooldown(
    flagged_windows: DataFrame, cooldown_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Return the alerts to send, suppressing a user's alerts for ``cooldown_ms`` after each one.

    A window function counts the later alerts that each alert would suppress. Whether an alert is
    sent depends on which earlier ones were sent, which a window function cannot express, so a
    sequential pass over the sorted rows skips the suppressed alerts.
    """
    require_positive(cooldown_ms=cooldown_ms)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def filter_sent_alerts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = 0
        for batch in batches:
            suppressed_counts = batch["suppressed_count"].to_numpy()
            sent_indices = []
            while index < batch.num_rows:
                sent_indices.append(index)
                index += 1 + int(suppressed_counts[index])
            index -= batch.num_rows
            yield batch.take(pa.array(sent_indices, pa.int64()))

    by_time = Window.partitionBy("user_id").orderBy(widen_to_decimal("window_start_ms"))
    alerts = flagged_windows.select(
        "user_id",
        "window_start_ms",
        "click_count",
        sum_between(F.lit(1), by_time, 1, cooldown_ms - 1).alias("suppressed_count"),
    )
    return alerts.sortWithinPartitions("user_id", "window_start_ms").mapInArrow(
        filter_sent_alerts, alerts.schema
    )


def detect_trailing_bursts(
    events: DataFrame, rule: BurstRule = BURST_RULE
) -> DataFrame:
    """Return clicks at which the user's count over the exact trailing window exceeds the threshold.

    ``in_flagged_window`` is false for clicks that the slide-aligned windows miss. Clicks are
    counted per millisecond and partitioned into time blocks, each padded by one window on both
    sides, which distributes a high-volume user across many tasks.
    """
    time_ms = F.col("event_time_ms")
    block_ms = rule.window_ms * _WINDOWS_PER_BLOCK
    join_keys = ["user_id", "event_time_ms"]
    clicks = salt_heavy_keys(
        filter_by_event_type(events, CLICK).select("arrival_seq", *join_keys), join_keys
    )
    blocks = F.sequence(
        interval_index(add_ms(time_ms, -rule.window_ms), block_ms),
        interval_index(add_ms(time_ms, rule.window_ms), block_ms),
    )
    by_block = Window.partitionBy("user_id", "block_no")
    by_time = by_block.orderBy(widen_to_decimal(time_ms))
    by_pane = by_block.orderBy(widen_to_decimal("pane_ms"))
    max_offset_ms = rule.window_ms - rule.slide_ms
    window_counts = [
        sum_between("clicks", by_pane, -offset, max_offset_ms - offset)
        for offset in range(0, rule.window_ms, rule.slide_ms)
    ]
    over_threshold = (
        clicks.groupBy(*join_keys, "salt")
        .agg(F.count("*").alias("clicks"))
        .select("*", pane_start(rule), F.explode(blocks).alias("block_no"))
        .withColumn(
            "trailing_count", sum_between("clicks", by_time, 1 - rule.window_ms, 0)
        )
        .withColumn(
            "in_flagged_window", F.array_max(F.array(*window_counts)) > rule.threshold
        )
        .where(F.col("block_no") == interval_index(time_ms, block_ms))
        .where(F.col("trailing_count") > rule.threshold)
    )
    return clicks.join(over_threshold, [*join_keys, "salt"]).select(
        "arrival_seq", *join_keys, "trailing_count", "in_flagged_window"
    )


def find_events_after_alerts(
    events: DataFrame,
    alerts: DataFrame,
    lookback_ms: int,
    slide_ms: int = BURST_RULE.slide_ms,
) -> DataFrame:
    """Return events that occur at most ``lookback_ms`` after an alert for the same user ends.

    Adds ``alert_count`` and ``last_alert_end_ms``. Joining on the user alone would pair every alert
    with every event of a high-volume user. Alert ends are slide-aligned and ``lookback_ms`` is a
    multiple of the slide, so all events between two slide boundaries match the same alerts. These
    alerts are counted once, at a representative timestamp, ``moment_ms``.
    """
    time_ms = F.col("event_time_ms")
    join_keys = ["user_id", "moment_ms"]
    bucketed = events.withColumn(
        "moment_ms", F.least(time_ms, floor_ms(time_ms, slide_ms) + 1)
    )
    salted = salt_heavy_keys(bucketed, join_keys)
    alert_ends = alerts.select(
        "user_id", F.col("window_end_ms").alias("moment_ms"), "window_end_ms"
    )
    by_time = Window.partitionBy("user_id").orderBy("moment_ms")
    is_alert = F.col("window_end_ms").isNotNull()
    alert_stats = (
        salted.select(*join_keys, "salt")
        .distinct()
        .unionByName(alert_ends, allowMissingColumns=True)
        .withColumn(
            "alert_count", sum_between(is_alert.cast("int"), by_time, -lookback_ms, 0)
        )
        .withColumn("last_alert_end_ms", F.max("window_end_ms").over(by_time))
        .where(~is_alert & (F.col("alert_count") > 0))
    )
    return salted.join(alert_stats, [*join_keys, "salt"]).select(
        *events.columns, "alert_count", "last_alert_end_ms"
    )


def sweep_thresholds(
    events: DataFrame,
    labels: DataFrame,
    window_sizes_ms: Sequence[int] = (10_000, 30_000, 60_000),
    thresholds: Sequence[int] = (5, 10, 15, 20, 30),
    slide_ms: int = BURST_RULE.slide_ms,
) -> DataFrame:
    """Count alerts and flagged users, by label, for every combination of window size and threshold.

    All rules are evaluated in one pass, since each shorter window is a prefix of the longest one.
    """
    rules = [
        BurstRule(size, slide_ms, threshold)
        for size in window_sizes_ms
        for threshold in thresholds
    ]
    lengths_ms = {f"clicks_{size}": size for size in window_sizes_ms}
    alert_counts = [
        F.count_if(F.col(f"clicks_{rule.window_ms}") > rule.threshold) for rule in rules
    ]
    per_user = (
        _count_window_clicks(events, slide_ms, **lengths_ms)
        .where(F.col(f"clicks_{max(window_sizes_ms)}") > min(thresholds))
        .groupBy("user_id")
        .agg(F.array(*alert_counts).alias("alerts"))
    )
    totals = (
        per_user.join(labels, "user_id", "left")
        .select("label", F.posexplode("alerts").alias("rule_no", "alert_count"))
        .where(F.col("alert_count") > 0)
        .groupBy("rule_no")
        .agg(
            F.sum("alert_count").alias("alert_count"),
            F.count("*").alias("flagged_users"),
            F.count_if(F.col("label") == AUTOMATED).alias("automated_users"),
            F.count_if(F.col("label") == HUMAN).alias("human_users"),
        )
    )
    param_grid = events.sparkSession.createDataFrame(
        pa.table(
            {
                "rule_no": pa.array(range(len(rules)), pa.int32()),
                "window_size_ms": pa.array(
                    [rule.window_ms for rule in rules], pa.int64()
                ),
                "click_threshold": pa.array(
                    [rule.threshold for rule in rules], pa.int32()
                ),
            }
        )
    )
    return param_grid.join(totals, "rule_no", "left").drop("rule_no").fillna(0)


def page_clicks_without_bursts(
    events: DataFrame, pages: DataFrame, rule: BurstRule = BURST_RULE
) -> DataFrame:
    """Count daily clicks per page, split into burst (in a flagged window) and clean clicks."""
    clicks = (
        filter_by_event_type(events, CLICK)
        .where(F.col("page_id").isNotNull())
        .groupBy(
            "user_id",
            pane_start(rule),
            utc_date("event_time_ms").alias("event_date"),
            "page_id",
        )
        .agg(F.count("*").alias("clicks"))
    )
    burst_panes = mark_burst_panes(count_clicks_per_pane(events, rule), rule).where(
        "in_burst"
    )
    daily_counts = (
        clicks.join(burst_panes, ["user_id", "pane_ms"], "left")
        .withColumn(
            "burst_clicks", F.when(F.col("in_burst"), F.col("clicks")).otherwise(0)
        )
        .groupBy("event_date", "page_id", "user_id")
        .agg(
            F.sum("burst_clicks").alias("burst"),
            F.sum(F.col("clicks") - F.col("burst_clicks")).alias("clean"),
        )
        .groupBy("event_date", "page_id")
        .agg(
            F.sum("burst").alias("burst_clicks"),
            F.sum("clean").alias("clean_clicks"),
            F.count_if(F.col("clean") > 0).alias("clean_users"),
        )
    )
    return with_section(daily_counts, pages).select(
        "event_date",
        "page_id",
        "page_section",
        "burst_clicks",
        "clean_clicks",
        "clean_users",
    )


def _count_window_clicks(
    events: DataFrame, slide_ms: int, **lengths_ms: int
) -> DataFrame:
    """Count clicks per user and ``window_start_ms``, with one column per named window length."""
    time_ms = F.col("event_time_ms")
    max_length_ms = max(lengths_ms.values())

    def make_count_measure(length_ms: int) -> Callable[[Column], Column]:
        if length_ms == max_length_ms:
            return lambda _: F.lit(1)
        return lambda start_ms: (time_ms - start_ms < length_ms).cast("int")

    measures = {
        name: make_count_measure(length_ms) for name, length_ms in lengths_ms.items()
    }
    return sum_sliding_windows(
        filter_by_event_type(events, CLICK),
        "event_time_ms",
        max_length_ms,
        slide_ms,
        **measures,
    )
