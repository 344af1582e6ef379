"""Approximate reports computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import sketches
from clicktide.plans.runs import catch_up
from clicktide.sources import tables
from clicktide.storage.keyed_table import overwrite_table
from clicktide.storage.workspace import unique_folder_path
from clicktide.streaming import live_tables


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users in the archive per hour, per day and overall."""
    return sketches.estimate_active_users(tables.read_user_events(spark, data_dir))


def approx_weekly_page_reach(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct users per page over a rolling week."""
    daily_sketches = overwrite_table(
        sketches.build_daily_page_summaries(tables.read_user_events(spark, data_dir)),
        folder or unique_folder_path(spark, "page-summaries"),
        ["page_id", "event_date"],
    )
    return sketches.estimate_weekly_page_reach(daily_sketches)


def approx_event_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time to the next event, per site section."""
    pages = tables.site_pages(spark, data_dir)
    return sketches.estimate_event_gap_quantiles(
        tables.read_user_events(spark, data_dir), pages
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per topic partition and hour to detect stalls."""
    return sketches.estimate_arrival_delay_quantiles(
        tables.read_topic_events(spark, data_dir)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly heavy-hitter users in the stream, using at most 1,000 counters per hour."""
    output_path = catch_up(spark, data_dir, live_tables.start_heavy_users)
    return live_tables.read_heavy_users(spark, output_path)
