"""Validate models against held-out data, exact solutions and their invariants."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clicktide import schemas
from clicktide.models import (
    automation,
    gap_mixture,
    payment_reach,
    segments,
    session_end,
)
from clicktide.operators.enrichment import get_latest_user_labels
from clicktide.plans import models
from clicktide.plans.common_sql import ARCHIVE_EVENTS
from clicktide.sources import tables
from clicktide.storage import workspace
from tests.support import T0, Event, archive, create_df, rows, run_sql

CUTOFF_MS = models.EVENT_CUTOFF.timestamp() * 1_000


def load_event_transitions(data_dir: str) -> pd.DataFrame:
    """Return each event with the gap to the user's next event and that event's page."""
    sql = f"""
        WITH {ARCHIVE_EVENTS}
        SELECT arrival_seq, user_id, event_type, page_id, event_time_ms,
            lead(event_time_ms) OVER w - event_time_ms AS pause, lead(page_id) OVER w AS next_page,
            lead(arrival_seq) OVER w AS next_seq
        FROM used WINDOW w AS (PARTITION BY user_id ORDER BY event_time_ms, arrival_seq)"""
    return run_sql(data_dir, sql).to_pandas()


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (positives + 1) / 2) / negatives


def test_classifier_ranks_held_out_bots_higher_without_label_leakage(spark, sample_dir):
    scored = (
        models.automated_user_classifier(spark, sample_dir)
        .toPandas()
        .set_index("user_id")
    )
    held_out = scored[scored.data_split == "test"]
    assert sorted(scored.index) == sorted(
        set(load_event_transitions(sample_dir).user_id)
    )
    assert scored.score.between(0, 1).all()
    assert compute_roc_auc(held_out.score, held_out.label == "automated") >= 0.7

    inverted_label = F.when(F.col("label") == "human", "automated").otherwise("human")
    flipped_labels = get_latest_user_labels(
        tables.verdicts(spark, sample_dir)
    ).withColumn(
        "label",
        F.when(F.col("reviewed_at") < models.VERDICT_CUTOFF, F.col("label")).otherwise(
            inverted_label
        ),
    )
    events = tables.read_user_events(spark, sample_dir)
    rescored = automation.score_users(events, flipped_labels, models.VERDICT_CUTOFF)
    assert dict(rows(rescored, "user_id", "score")) == scored.score.to_dict()


def test_scores_default_to_one_half_with_single_class_labels(spark):
    labels = get_latest_user_labels(
        create_df(spark, schemas.VERDICTS_SCHEMA, [(1, "a", "human", T0)])
    )
    events = archive(spark, [Event("a", 1), Event("b", 2)])

    scored = automation.score_users(events, labels, models.VERDICT_CUTOFF)
    assert rows(scored) == [
        ("a", "train", "human", 0.5),
        ("b", "unlabelled", None, 0.5),
    ]


def test_segment_features_match_expected_values(spark):
    event_types_by_time = {0: "click", 4_000: "scroll", 10_000: None, 99_000: "click"}
    events = archive(
        spark,
        [Event("u", *item) for item in event_types_by_time.items()]
        + [Event("once", 5)],
    )

    single_event_user, multi_event_user = rows(segments.build_segment_features(events))
    assert single_event_user == ("once", 0.0, 1.0, 0.0, 0.0)
    assert multi_event_user[1:] == pytest.approx(
        (math.log(4), 0.5, math.log(2), math.log(1 + 5))
    )


def test_clusters_are_compact_and_assign_users_to_nearest_centroid(spark, sample_dir):
    users = models.user_behaviour_clusters(spark, sample_dir).toPandas()
    features = users[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(users.cluster_id).mean().to_numpy()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)

    assert set(users.cluster_id) == set(range(5))
    assert squared_distances[users.index, users.cluster_id].sum() <= 0.45 * scaled.size
    assert (squared_distances.argmin(axis=1) == users.cluster_id).mean() >= 0.95


def test_next_page_model_beats_popularity_baseline(spark, sample_dir):
    events = load_event_transitions(sample_dir).dropna(subset=["page_id", "next_page"])
    transitions = events[
        (events.pause <= 30_000) & (events.page_id != events.next_page)
    ]
    is_training = transitions.event_time_ms + transitions.pause < CUTOFF_MS
    popular_pages = transitions[is_training].next_page.value_counts().index[:3]

    predictions = models.next_page_model(spark, sample_dir).collect()
    assert sorted(row.arrival_seq for row in predictions) == sorted(
        transitions[~is_training].next_seq
    )
    assert all(len(set(pages)) == len(pages) <= 3 for *_, pages in predictions)
    hits = sum(row.to_page_id in row.predicted_page_ids for row in predictions)
    assert hits >= 1.8 * sum(row.to_page_id in popular_pages for row in predictions)


def test_session_end_predictions_are_calibrated_and_better_than_chance(
    spark, sample_dir
):
    held_out = (
        load_event_transitions(sample_dir)
        .query("event_time_ms >= @CUTOFF_MS")
        .set_index("arrival_seq")
    )

    scored = (
        models.session_end_model(spark, sample_dir).toPandas().set_index("arrival_seq")
    )
    assert scored.ends_session.to_dict() == (~(held_out.pause <= 30_000)).to_dict()
    assert compute_roc_auc(scored.end_probability, scored.ends_session) >= 0.55
    assert scored.end_probability.mean() == pytest.approx(
        scored.ends_session.mean(), abs=0.03
    )


def test_session_end_features_do_not_leak_future_events(spark, awkward_dir):
    events = tables.read_user_events(spark, awkward_dir)
    pages = tables.site_pages(spark, awkward_dir)
    cutoff_filter = F.col("event_time_ms") <= T0
    columns = ("arrival_seq", *session_end.FEATURES)

    with_future = session_end.build_session_end_examples(events, pages).where(
        cutoff_filter
    )
    without_future = session_end.build_session_end_examples(
        events.where(cutoff_filter), pages
    )
    assert rows(with_future, *columns) == rows(without_future, *columns)


@pytest.mark.parametrize("tables_name", ["sample_dir", "awkward_dir"])
def test_extra_em_iteration_does_not_improve_gap_mixture(spark, request, tables_name):
    data_dir = request.getfixturevalue(tables_name)
    log_gaps = np.log(
        load_event_transitions(data_dir)
        .query("1 <= pause <= 86400000")
        .pause.to_numpy()
    )[:, None]

    def weighted_densities(weights, means, stddevs):
        return weights / stddevs * np.exp(-(((log_gaps - means) / stddevs) ** 2) / 2)

    def mean_log_likelihood(*params):
        return np.log(weighted_densities(*params).sum(axis=1)).mean()

    fit = models.session_gap_mixture(spark, data_dir).toPandas().sort_values("log_mean")
    params = fit.weight.to_numpy(), fit.log_mean.to_numpy(), fit.log_stddev.to_numpy()
    posteriors = weighted_densities(*params) / weighted_densities(*params).sum(
        axis=1, keepdims=True
    )
    means = (posteriors * log_gaps).sum(axis=0) / posteriors.sum(axis=0)
    stddevs = np.sqrt(
        (posteriors * (log_gaps - means) ** 2).sum(axis=0) / posteriors.sum(axis=0)
    )

    assert list(fit.component) == ["short", "long"]
    assert list(fit.gap_count) == [len(log_gaps)] * 2
    assert fit.weight.sum() == pytest.approx(1)
    assert (
        mean_log_likelihood(posteriors.mean(axis=0), means, stddevs.clip(0.1))
        < mean_log_likelihood(*params) + 1e-4
    )
    assert (
        mean_log_likelihood(*params)
        >= mean_log_likelihood(1, log_gaps.mean(), log_gaps.std()) + 0.05
    )


def test_gap_mixture_is_empty_for_constant_gaps(spark):
    events = archive(spark, [Event("u", 1_000 * n) for n in range(5)])

    assert rows(gap_mixture.fit_gap_mixture(events)) == []


@pytest.mark.parametrize("tables_name", ["sample_dir", "awkward_dir"])
def test_payment_reach_matches_fixed_point_iteration(spark, request, tables_name):
    data_dir = request.getfixturevalue(tables_name)
    events = load_event_transitions(data_dir).dropna(subset="page_id")
    visit_counts = Counter(events.page_id)
    page_index = {page: n for n, page in enumerate(sorted(visit_counts))}
    payment_pages = run_sql(
        data_dir, "SELECT page_id FROM site_pages WHERE page_section = 'payment'"
    )
    is_payment = np.isin(list(page_index), payment_pages["page_id"].to_pylist())
    transition_matrix = np.zeros((len(page_index), len(page_index)))
    for event in events[
        (events.pause <= 30_000) & events.next_page.notna()
    ].itertuples():
        transition_matrix[page_index[event.page_id], page_index[event.next_page]] += (
            1 / visit_counts[event.page_id]
        )
    probabilities = np.zeros(len(page_index))
    for _ in range(2_000):
        probabilities = np.where(is_payment, 1, transition_matrix @ probabilities)

    actual = rows(models.payment_reach_probability(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(visit_counts.items())
    assert [row[2] for row in actual] == pytest.approx(probabilities, abs=1e-9)
    assert [row[2] == 0 for row in actual] == list(probabilities == 0)


def test_distributed_markov_chain_matches_in_memory_probabilities(spark):
    rng = random.Random(0)
    page_ids = ["a", "b", "c", "pay"]
    visits = [(f"user{n // 2}", rng.choice(page_ids)) for n in range(40)]
    visits += [(f"alone{n}", rng.choice(page_ids)) for n in range(200)]
    visits += [("trapped", page) for page in "xyxy"]
    events = archive(
        spark, [Event(user, n, page=page) for n, (user, page) in enumerate(visits)]
    )
    pages = create_df(spark, schemas.SITE_PAGES_SCHEMA, [("pay", "payment")])

    def compute_probabilities(**limits: int) -> dict:
        reach = payment_reach.compute_payment_reach(events, pages, **limits)
        return dict(rows(reach, "page_id", "reach_probability"))

    distributed = compute_probabilities(in_memory_bytes=0)
    assert distributed == pytest.approx(compute_probabilities(), abs=1e-11)
    assert distributed["x"] == 0


@pytest.mark.parametrize("laps", [1_000, 100_000, 10_000_000])
def test_solver_converges_in_bounded_iterations_on_two_page_cycle(
    spark, monkeypatch, laps
):
    calls = []
    original_method = payment_reach.InMemoryMarkovChain.minus_onward
    monkeypatch.setattr(
        payment_reach.InMemoryMarkovChain,
        "minus_onward",
        lambda *args: calls.append(1) or original_method(*args),
    )
    counts = [("a", "b", laps), ("b", "a", laps - 1), ("b", "pay", 1)]
    transitions = create_df(
        spark, "page_id string, successor string, count bigint", counts
    )
    probabilities = payment_reach.compute_reach_probabilities(
        transitions, create_df(spark, "page_id string", [("pay",)])
    )

    assert dict(rows(probabilities)) == pytest.approx({"a": 1, "b": 1}, abs=1e-8)
    assert len(calls) <= 6


@pytest.mark.parametrize("in_memory_bytes", [0, 20_000])
def test_large_markov_chain_does_not_accumulate_intermediate_tables(
    spark, monkeypatch, tmp_path, in_memory_bytes
):
    rng = random.Random(1)
    page_ids = [f"page{n}" for n in range(30)]
    counts = [
        (page, successor, rng.randint(1, 9))
        for page in page_ids
        for successor in [*page_ids, "pay"]
    ]
    counts += [(page, None, 3_000) for page in page_ids]
    transitions = create_df(
        spark, "page_id string, successor string, count bigint", counts
    )
    target_pages = create_df(spark, "page_id string", [("pay",)])
    in_memory = dict(
        rows(payment_reach.compute_reach_probabilities(transitions, target_pages))
    )

    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    actual = dict(
        rows(
            payment_reach.compute_reach_probabilities(
                transitions, target_pages, in_memory_bytes
            )
        )
    )
    assert actual == pytest.approx(in_memory, abs=1e-11)
    assert len(list(tmp_path.glob("clicktide/*"))) <= 5
