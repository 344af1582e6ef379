"""User journey reports computed from the archive."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import journeys
from clicktide.sources import tables


def page_dwell_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time and session entry and exit counts per page."""
    return journeys.page_dwell_and_exits(tables.read_user_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within sessions."""
    return journeys.page_transitions(tables.read_user_events(spark, data_dir))


def payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions reaching each funnel stage: catalog, item, basket and payment."""
    return journeys.compute_funnel(
        tables.read_user_events(spark, data_dir), tables.site_pages(spark, data_dir)
    )


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 three-page paths by session count."""
    return journeys.top_page_paths(tables.read_user_events(spark, data_dir))
