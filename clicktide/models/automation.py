"""Detect bots with a classifier trained on manual labels instead of a fixed burst rule."""

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.events import is_click
from clicktide.operators.enrichment import AUTOMATED
from clicktide.operators.journeys import with_next_event
from clicktide.settings import DAY_MS, HOUR_MS, SECOND_MS, SESSION_GAP_MS
from clicktide.storage.workspace import materialize

_NIGHT_END_MS = 6 * HOUR_MS


def compute_behaviour_features(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Compute per-user features for event volume, event type mix, timing and navigation."""
    pause_ms = F.col("pause_ms")
    log_pause = F.when(pause_ms.between(1, gap_ms), F.log(pause_ms))

    def fraction_where(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    feature_exprs = {
        "event_count": F.count("*"),
        "click_share": fraction_where(is_click()),
        "scroll_share": fraction_where(F.col("event_type") == "scroll"),
        "night_share": fraction_where(
            F.pmod("event_time_ms", F.lit(DAY_MS)) < _NIGHT_END_MS
        ),
        "break_share": fraction_where(pause_ms > gap_ms),
        "rapid_share": fraction_where(pause_ms.between(1, SECOND_MS)),
        "same_page_share": fraction_where(F.col("page_id") == F.col("next_page_id")),
        "log_pause_mean": F.avg(log_pause),
        "log_pause_spread": F.stddev_pop(log_pause),
        "log_pause_min": F.min(log_pause),
    }
    # Round away differences from floating-point summation order to keep scores reproducible.
    feature_cols = [
        F.round(expr.cast("double"), 6).alias(name)
        for name, expr in feature_exprs.items()
    ]
    return with_next_event(events).groupBy("user_id").agg(*feature_cols).fillna(0.0)


def score_users(
    events: DataFrame, labels: DataFrame, train_before: datetime
) -> DataFrame:
    """Return each user's ``score`` from 0 (human) to 1 (bot), with their label and ``data_split``.

    A random forest is trained on labels reviewed before ``train_before``. Later labels are held
    out and do not affect scores. If the training set lacks either class, every user scores 0.5.
    """
    features = compute_behaviour_features(events)
    data_split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("reviewed_at") < train_before, "train")
        .otherwise("test")
    )
    users = materialize(
        features.join(labels, "user_id", "left").withColumn("data_split", data_split)
    ).withColumn(
        "features", array_to_vector(F.array(*features.drop("user_id").columns))
    )
    output_cols = ["user_id", "data_split", "label"]

    train_users = users.where(F.col("data_split") == "train")
    if train_users.select("label").distinct().count() < 2:
        return users.select(*output_cols, F.lit(0.5).alias("score"))

    # Bootstrap sampling depends on row position, so partition and sort deterministically.
    train_examples = (
        train_users.repartition(
            events.sparkSession.sparkContext.defaultParallelism, "user_id"
        )
        .sortWithinPartitions("user_id")
        .select(
            "features",
            (F.col("label") == AUTOMATED).cast("double").alias("is_automated"),
        )
    )
    classifier = RandomForestClassifier(
        labelCol="is_automated", numTrees=60, maxDepth=6, minInstancesPerNode=3, seed=0
    )
    predictions = classifier.fit(train_examples).transform(users)
    return predictions.select(
        *output_cols, vector_to_array("probability")[1].alias("score")
    )
