"""Predict whether each event is the last one before its session times out."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import elapsed_ms
from clicktide.operators.enrichment import UNKNOWN_SECTION, with_section
from clicktide.operators.timeline import (
    lead_scan,
    lag_scan,
    running_sum_scan,
    build_user_timeline,
)
from clicktide.settings import SESSION_GAP_MS
from clicktide.storage.workspace import materialize

FEATURES = (
    "page_section",
    "event_type",
    "last_pause_band",
    "usual_length_band",
    "page_changed",
)

# Prior session length, in events, for users with no history.
_PRIOR_SESSION_EVENTS = 10
# Longer sessions share one bucket, so users who never pause do not produce unseen categories.
_LONGEST_USUAL_SESSION = 200
_NUM_HASHED_FEATURES = 1 << 12


def build_session_end_examples(
    events: DataFrame, pages: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Label each event with ``ends_session`` and build features from it and earlier events only."""
    time_ms = F.col("event_time_ms")
    since_previous_ms = elapsed_ms("previous_ms", time_ms)
    last_pause_ms = F.when(since_previous_ms <= gap_ms, since_previous_ms)
    timeline = (
        build_user_timeline(events)
        .scan(
            previous_ms=lag_scan(time_ms),
            previous_page_id=lag_scan("page_id"),
            next_ms=lead_scan(time_ms),
            events_so_far=running_sum_scan(F.lit(1)),
        )
        .scan(sessions_so_far=running_sum_scan(last_pause_ms.isNull().cast("int")))
    )
    avg_session_length = (F.col("events_so_far") + _PRIOR_SESSION_EVENTS) / F.col(
        "sessions_so_far"
    )
    return with_section(timeline.rows, pages, UNKNOWN_SECTION).select(
        "arrival_seq",
        "user_id",
        "event_time_ms",
        F.coalesce(elapsed_ms(time_ms, "next_ms") > gap_ms, F.lit(True)).alias(
            "ends_session"
        ),
        "page_section",
        F.coalesce("event_type", F.lit("")).alias("event_type"),
        F.coalesce(_log_bucket(last_pause_ms, 1), F.lit(-1)).alias("last_pause_band"),
        _log_bucket(
            F.least(avg_session_length, F.lit(_LONGEST_USUAL_SESSION)), 2
        ).alias("usual_length_band"),
        (~F.col("page_id").eqNullSafe(F.col("previous_page_id"))).alias("page_changed"),
    )


def predict_session_ends(
    events: DataFrame,
    pages: DataFrame,
    train_before_ms: int,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Return ``end_probability`` and the true label for each event at or after ``train_before_ms``.

    A logistic regression is trained on earlier events whose outcome was known by the cutoff. All
    features are categorical, so identical examples are aggregated into one weighted row, and the
    cost of optimizer iterations and model scoring does not grow with the number of events.
    """
    examples = materialize(build_session_end_examples(events, pages, gap_ms))
    train_examples = materialize(
        examples.where(F.col("event_time_ms") < train_before_ms - gap_ms)
        .groupBy(*FEATURES, F.col("ends_session").cast("double").alias("label"))
        .count()
    )
    test_examples = examples.where(F.col("event_time_ms") >= train_before_ms)
    output_cols = ["arrival_seq", "user_id", "ends_session"]
    if train_examples.select("label").distinct().count() < 2:
        return test_examples.select(*output_cols, F.lit(0.5).alias("end_probability"))

    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=0.003, maxIter=30, tol=1e-4
    )
    model = classifier.fit(hasher.transform(train_examples))
    scores = model.transform(
        hasher.transform(test_examples.select(*FEATURES).distinct())
    ).select(*FEATURES, vector_to_array("probability")[1].alias("end_probability"))
    return test_examples.join(materialize(scores), list(FEATURES)).select(
        *output_cols, "end_probability"
    )


def _log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    return F.floor(F.log2(value + 1) * buckets_per_doubling)
