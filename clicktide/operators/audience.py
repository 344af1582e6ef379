"""Audience metrics: user profiles, active user counts and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.events import has_time, is_click
from clicktide.functions.time import epoch_day_to_date, epoch_day, floor_ms
from clicktide.operators.bursts import detect_burst_windows
from clicktide.operators.sessions import (
    time_bucket_start,
    sessionize_spans,
    aggregate_time_spans,
)
from clicktide.settings import (
    BURST_RULE,
    MINUTE_MS,
    SESSION_GAP_MS,
    WEEK_DAYS,
    BurstRule,
)


def build_user_profiles(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS, rule: BurstRule = BURST_RULE
) -> DataFrame:
    """Build one row per user with totals, peak events per minute, alerts, sessions and top page.

    Each aggregate is already partitioned by user, so the joins need no additional shuffle.
    """
    spans = aggregate_time_spans(
        events,
        [
            floor_ms("event_time_ms", MINUTE_MS).alias("minute_ms"),
            time_bucket_start(gap_ms),
        ],
        F.count_if(is_click()).alias("click_count"),
    )
    user_totals = (
        sessionize_spans(spans, gap_ms)
        .withColumn(
            "minute_count",
            F.sum("event_count").over(Window.partitionBy("user_id", "minute_ms")),
        )
        .groupBy("user_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("click_count").alias("click_count"),
            F.min("first_ms").alias("first_event_ms"),
            F.max("last_ms").alias("last_event_ms"),
            F.max("minute_count").alias("peak_minute_count"),
            F.count_if(F.col("first_ms") == F.col("session_start_ms")).alias(
                "session_count"
            ),
        )
    )
    alert_counts = (
        detect_burst_windows(events, rule)
        .groupBy("user_id")
        .agg(F.count("*").alias("alert_count"))
    )
    top_pages = (
        events.where(F.col("page_id").isNotNull())
        .groupBy("user_id", "page_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.min(F.struct(-F.col("count"), "page_id"))["page_id"].alias("top_page_id")
        )
    )
    return (
        user_totals.join(alert_counts, "user_id", "left")
        .join(top_pages, "user_id", "left")
        .select(
            "user_id",
            "event_count",
            "click_count",
            "first_event_ms",
            "last_event_ms",
            "peak_minute_count",
            F.coalesce("alert_count", F.lit(0)).alias("alert_count"),
            "session_count",
            "top_page_id",
        )
    )


def active_users(events: DataFrame, window_days: int = WEEK_DAYS) -> DataFrame:
    """Compute exact daily, rolling weekly and new active user counts per date.

    Each active day is expanded to cover the dates before the user's next active day, up to
    ``window_days`` days. This counts each user once per date and avoids a distinct count over
    overlapping windows.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    last_counted_day = (
        F.least(F.col("day") + window_days, F.lead("day").over(user_window)) - 1
    )
    is_active_day = F.col("counted_day") == F.col("day")
    return (
        _get_active_days(events)
        .withColumns(
            {
                "until": last_counted_day,
                "is_first": F.lag("day").over(user_window).isNull(),
            }
        )
        .withColumn("counted_day", F.explode(F.sequence("day", "until")))
        .groupBy("counted_day")
        .agg(
            F.count_if(is_active_day).alias("daily_users"),
            F.count("*").alias("weekly_users"),
            F.count_if(is_active_day & F.col("is_first")).alias("new_users"),
        )
        .where(F.col("daily_users") > 0)
        .select(
            epoch_day_to_date("counted_day").alias("activity_date"),
            "daily_users",
            "weekly_users",
            "new_users",
        )
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by first active date."""
    # Every member is active on the cohort's first day, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return (
        _get_active_days(events)
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_day", "day")
        .agg(F.count("*").alias("active_users"))
        .select(
            epoch_day_to_date("cohort_day").alias("cohort_date"),
            (F.col("day") - F.col("cohort_day")).try_cast("int").alias("day_offset"),
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def _get_active_days(events: DataFrame) -> DataFrame:
    """Return distinct user and epoch day pairs from events with a valid timestamp."""
    day = epoch_day("event_time_ms").alias("day")
    return events.where(has_time()).select("user_id", day).distinct()
