"""Click-burst reports over the archive."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import bursts, rings
from clicktide.operators.enrichment import get_latest_user_labels
from clicktide.sources import tables


def sliding_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's clicks in 30-second windows sliding by 5 seconds."""
    return bursts.sliding_click_counts(tables.read_user_events(spark, data_dir))


def click_burst_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-second windows in which a user clicked more than 10 times."""
    return bursts.detect_burst_windows(tables.read_user_events(spark, data_dir))


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's overlapping or adjacent burst windows into episodes."""
    return bursts.burst_episodes(tables.read_user_events(spark, data_dir))


def burst_alerts_with_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limit burst alerts to one per user every five minutes, counting suppressed alerts."""
    return bursts.apply_cooldown(click_burst_flags(spark, data_dir))


def trailing_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks that complete a burst in their trailing 30 seconds, slide-aligned or not."""
    return bursts.detect_trailing_bursts(tables.read_user_events(spark, data_dir))


def burst_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and flagged human and automated users per window size and threshold."""
    labels = get_latest_user_labels(tables.verdicts(spark, data_dir))
    return bursts.sweep_thresholds(tables.read_user_events(spark, data_dir), labels)


def page_clicks_without_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily clicks per page, reporting burst clicks separately."""
    pages = tables.site_pages(spark, data_dir)
    return bursts.page_clicks_without_bursts(
        tables.read_user_events(spark, data_dir), pages
    )


def burst_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users linked by bursts on the same page in the same minute."""
    return rings.detect_burst_rings(tables.read_user_events(spark, data_dir))
