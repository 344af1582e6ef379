"""Segment users by volume, click share, session length and pace."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.events import is_click
from clicktide.operators import sessions
from clicktide.settings import SECOND_MS, SESSION_GAP_MS
from clicktide.storage.workspace import materialize

FEATURES = ("log_events", "click_share", "log_session_events", "log_pace")


def build_segment_features(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Compute the four segmentation features for each user.

    The pauses within a session sum to its duration, so the mean pause can be derived from session
    aggregates without sorting each user's events.
    """
    spans = sessions.aggregate_time_spans(
        events,
        [sessions.time_bucket_start(gap_ms)],
        F.count_if(is_click()).alias("clicks"),
    )
    event_count = F.sum("event_count")
    session_count = F.count("*")
    active_seconds = (
        F.sum(F.col("session_end_ms") - F.col("session_start_ms")) / SECOND_MS
    )
    mean_pause = F.coalesce(
        F.try_divide(active_seconds, event_count - session_count), F.lit(0.0)
    )
    return (
        sessions.merge_spans(
            sessions.sessionize_spans(spans, gap_ms), F.sum("clicks").alias("clicks")
        )
        .groupBy("user_id")
        .agg(
            F.log(event_count).alias("log_events"),
            (F.sum("clicks") / event_count).alias("click_share"),
            F.log(event_count / session_count).alias("log_session_events"),
            F.log1p(mean_pause).alias("log_pace"),
        )
    )


def segment_users(
    events: DataFrame, num_segments: int = 5, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return each user's features and ``cluster_id``, using k-means on standardised features."""
    users = materialize(build_segment_features(events, gap_ms))
    if users.isEmpty():
        return users.withColumn("cluster_id", F.lit(0))
    raw_features = users.withColumn("raw", array_to_vector(F.array(*FEATURES)))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled_features = scaler.fit(raw_features).transform(raw_features)
    # The default solver fails if there are fewer distinct feature vectors than clusters.
    k_means = KMeans(
        k=num_segments,
        predictionCol="cluster_id",
        maxIter=100,
        tol=0.01,
        seed=0,
        solver="row",
    )
    return (
        k_means.fit(scaled_features)
        .transform(scaled_features)
        .select(*users.columns, "cluster_id")
    )
