"""Predict a user's most likely next pages from their current page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.joins import lookup_join
from clicktide.operators.journeys import extract_page_transitions
from clicktide.storage.workspace import materialize


def get_top_successors(transitions: DataFrame, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` most frequent next pages per ``from_page_id`` as ``successors``."""
    rank_window = Window.partitionBy("from_page_id").orderBy(
        F.desc("count"), "to_page_id"
    )
    ranked_pages = F.sort_array(F.collect_list(F.struct("rank", "to_page_id")))
    return (
        transitions.groupBy("from_page_id", "to_page_id")
        .count()
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top_k)
        .groupBy("from_page_id")
        .agg(ranked_pages["to_page_id"].alias("successors"))
    )


def predict_next_pages(
    events: DataFrame, train_before_ms: int, top_k: int = 3
) -> DataFrame:
    """Return each transition at or after ``train_before_ms`` with its ``predicted_page_ids``.

    The model is a first-order Markov chain trained on earlier transitions. If a page has too few
    known successors, its predictions are padded with the most popular target pages overall.
    """
    transitions = materialize(extract_page_transitions(events).drop("user_id"))
    is_training = F.col("event_time_ms") < train_before_ms
    train_transitions = transitions.where(is_training)

    # Take one extra page because the current page is never a transition's target.
    target_counts = (
        train_transitions.groupBy("to_page_id")
        .count()
        .orderBy(F.desc("count"), "to_page_id")
    )
    popular_pages = F.lit(
        [row.to_page_id for row in target_counts.take(top_k + 1)]
    ).cast("array<string>")
    candidates = F.coalesce(F.concat("successors", popular_pages), popular_pages)
    predictions = F.slice(F.array_except(candidates, F.array("from_page_id")), 1, top_k)
    successors = materialize(get_top_successors(train_transitions, top_k))
    return (
        lookup_join(
            transitions.where(~is_training),
            successors,
            "from_page_id",
            "arrival_seq",
            how="left",
        )
        .withColumn("predicted_page_ids", predictions)
        .select("arrival_seq", "from_page_id", "to_page_id", "predicted_page_ids")
    )
