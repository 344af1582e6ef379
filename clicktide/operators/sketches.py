"""Approximate distinct user counts, quantiles and heavy hitters using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.events import has_time
from clicktide.functions.time import floor_ms, received_ms, utc_date
from clicktide.operators.enrichment import UNKNOWN_SECTION, with_section
from clicktide.operators.journeys import with_next_event
from clicktide.settings import DAY_MS, HOUR_MS, WEEK_DAYS

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 kB.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def estimate_active_users(events: DataFrame) -> DataFrame:
    """Estimate distinct users per hour, per day and overall by merging hourly sketches."""
    hourly = events.groupBy(
        floor_ms("event_time_ms", HOUR_MS).alias("window_start_ms")
    ).agg(*_event_summary_aggs())
    daily = hourly.groupBy(
        floor_ms("window_start_ms", DAY_MS).alias("window_start_ms")
    ).agg(*_summary_merge_aggs())
    overall = hourly.agg(*_summary_merge_aggs()).withColumn("window_start_ms", F.lit(0))

    def estimate(grain: str, summaries: DataFrame) -> DataFrame:
        return summaries.select(
            F.lit(grain).alias("grain"),
            "window_start_ms",
            F.coalesce("event_count", F.lit(0)).alias("event_count"),
            F.hll_sketch_estimate("users").alias("approx_users"),
        )

    return (
        estimate("hour", hourly)
        .union(estimate("day", daily))
        .union(estimate("all", overall))
    )


def build_daily_page_summaries(events: DataFrame) -> DataFrame:
    """Compute the event count and a bounded-size HyperLogLog sketch of users per page and date."""
    return (
        events.where(F.col("page_id").isNotNull())
        .groupBy("page_id", utc_date("event_time_ms").alias("event_date"))
        .agg(*_event_summary_aggs())
    )


def estimate_weekly_page_reach(
    summaries: DataFrame, week_days: int = WEEK_DAYS
) -> DataFrame:
    """Return trailing-week event counts and estimated users for each date a page had events."""
    return (
        summaries.withColumn("age_days", F.explode(F.lit(list(range(week_days)))))
        .groupBy("page_id", F.date_add("event_date", "age_days").alias("event_date"))
        .agg(*_summary_merge_aggs(), F.min("age_days").alias("idle_days"))
        .where(F.col("idle_days") == 0)
        .select(
            "page_id",
            "event_date",
            F.col("event_count").alias("week_events"),
            F.hll_sketch_estimate("users").alias("approx_week_users"),
        )
    )


def estimate_event_gap_quantiles(
    events: DataFrame,
    pages: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the time to the next event, by the earlier event's page section."""
    gaps = with_next_event(events).where(F.col("pause_ms").isNotNull())
    return _estimate_percentiles(
        with_section(gaps, pages, UNKNOWN_SECTION),
        ["page_section"],
        "pause_ms",
        percentiles,
    ).withColumnsRenamed({"count": "gap_count", "value": "approx_gap_ms"})


def estimate_arrival_delay_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the delay from event time to arrival, per partition and hour."""
    delays = events.where(has_time()).select(
        "topic_partition",
        floor_ms(received_ms(), HOUR_MS).alias("hour_start_ms"),
        (received_ms() - F.col("event_time_ms")).alias("delay_ms"),
    )
    return _estimate_percentiles(
        delays, ["topic_partition", "hour_start_ms"], "delay_ms", percentiles
    ).withColumnsRenamed({"count": "event_count", "value": "approx_delay_ms"})


def count_hourly_user_events(events: DataFrame) -> DataFrame:
    """Return the exact ``count`` per arrival hour and user for :func:`merge_heavy_hitter_counters`."""
    hour = floor_ms(received_ms(), HOUR_MS).alias("hour_start_ms")
    return events.groupBy(hour, "user_id").count()


def merge_heavy_hitter_counters(counters: DataFrame, capacity: int) -> DataFrame:
    """Merge per-hour user counters into a Misra-Gries summary with fewer than ``capacity`` users.

    The ``capacity``-th largest count is subtracted from every counter and only positive counters
    are kept. The residual is stored under a null user, so the counters still sum to the hour's
    event count. After any number of merges, a user is undercounted by at most that total divided
    by ``capacity`` (Agarwal et al., "Mergeable Summaries", 2012).
    """
    merged = counters.groupBy("hour_start_ms", "user_id").agg(
        F.sum("count").alias("count")
    )
    hour_window = Window.partitionBy("hour_start_ms")
    decrement = F.max(
        F.when(F.col("rank") == capacity, F.col("count")).otherwise(0)
    ).over(hour_window)
    top_counters = (
        merged.where(F.col("user_id").isNotNull())
        .withColumn(
            "rank", F.row_number().over(hour_window.orderBy(F.desc("count"), "user_id"))
        )
        .where(F.col("rank") <= capacity)
        .select("hour_start_ms", "user_id", (F.col("count") - decrement).alias("count"))
        .where(F.col("count") > 0)
    )
    residuals = (
        merged.unionByName(top_counters.withColumn("count", -F.col("count")))
        .groupBy("hour_start_ms")
        .agg(F.sum("count").alias("count"))
    )
    return top_counters.unionByName(residuals, allowMissingColumns=True)


def heavy_users(counters: DataFrame, capacity: int) -> DataFrame:
    """Return the users whose counter is at least ``1 / capacity`` of their hour's event count.

    Users with at least twice that share are always included; users below that share never are.
    """
    return (
        counters.withColumn(
            "hour_events", F.sum("count").over(Window.partitionBy("hour_start_ms"))
        )
        .where(
            F.col("user_id").isNotNull()
            & (F.col("count") * capacity >= F.col("hour_events"))
        )
        .select(
            "hour_start_ms",
            "user_id",
            F.col("count").alias("approx_count"),
            "hour_events",
        )
    )


def _event_summary_aggs() -> list[Column]:
    # Hash first so that an empty user id is counted; the sketch skips empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _REGISTER_BITS)
    return [F.count("*").alias("event_count"), user_sketch.alias("users")]


def _summary_merge_aggs() -> list[Column]:
    return [
        F.sum("event_count").alias("event_count"),
        F.hll_union_agg("users").alias("users"),
    ]


def _estimate_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the group's ``count`` and the estimated ``value`` per group and ``percentile_no``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(value_col, fractions, _QUANTILE_ACCURACY)
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("count"), estimates.alias("estimates"))
        .select(
            *keys, "count", F.explode(percentile_map).alias("percentile_no", "value")
        )
        .select(*keys, "percentile_no", "count", "value")
    )
