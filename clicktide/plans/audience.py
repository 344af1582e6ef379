"""Reports on the users in the archive."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import audience
from clicktide.sources import tables


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's totals, peak minute count, burst alerts, sessions and top page."""
    return audience.build_user_profiles(tables.read_user_events(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily active, rolling weekly active and new users."""
    return audience.active_users(tables.read_user_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first activity date."""
    return audience.retention_cohorts(tables.read_user_events(spark, data_dir))
