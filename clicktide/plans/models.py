"""Train models on the archive and return their scores or fitted parameters."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clicktide.models import (
    automation,
    gap_mixture,
    next_page,
    payment_reach,
    segments,
    session_end,
)
from clicktide.operators.enrichment import get_latest_user_labels
from clicktide.settings import SECOND_MS
from clicktide.sources import tables

# Verdicts and events at or after these cutoffs are held out of training.
VERDICT_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)
EVENT_CUTOFF = datetime(2025, 3, 14, tzinfo=UTC)


def automated_user_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = VERDICT_CUTOFF
) -> DataFrame:
    """Score each user with a bot classifier trained on manual labels from before ``cutoff``."""
    labels = get_latest_user_labels(tables.verdicts(spark, data_dir))
    return automation.score_users(
        tables.read_user_events(spark, data_dir), labels, cutoff
    )


def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by event volume, click share, session length and pace."""
    return segments.segment_users(tables.read_user_events(spark, data_dir))


def next_page_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = EVENT_CUTOFF
) -> DataFrame:
    """Train on data before ``cutoff`` and predict the top three next pages per later transition."""
    return next_page.predict_next_pages(
        tables.read_user_events(spark, data_dir), _to_epoch_ms(cutoff)
    )


def session_end_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = EVENT_CUTOFF
) -> DataFrame:
    """Predict the probability that each holdout event is the last in its session."""
    events = tables.read_user_events(spark, data_dir)
    pages = tables.site_pages(spark, data_dir)
    return session_end.predict_session_ends(events, pages, _to_epoch_ms(cutoff))


def session_gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component log-normal mixture to separate within- and between-session gaps."""
    return gap_mixture.fit_gap_mixture(tables.read_user_events(spark, data_dir))


def payment_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's probability of reaching payment before timeout from page transitions."""
    events = tables.read_user_events(spark, data_dir)
    pages = tables.site_pages(spark, data_dir)
    return payment_reach.compute_payment_reach(events, pages)


def _to_epoch_ms(dt: datetime) -> int:
    return round(dt.timestamp() * SECOND_MS)
