import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.llm import quality
from clicktide.llm.decision_list import DecisionList, Threshold, learn_decision_list
from clicktide.llm.quality import evaluate_quality, learn_quality_rules
from clicktide.llm.queries import read_table
from clicktide.storage.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, get_physical_plan, rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text: str) -> tuple:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_metrics_match_reference_implementation(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(quality, "_START_BITS", 60)
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "ab ",
        "A\t",
        "#é ",
        "<\U0001f600>\n",
        "a\n",
        " \n",
        "\r\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(generate_words(rng, 60_000, "ab")),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(150)]
    repeated_words = generate_words(rng, 13)
    texts += [
        " ".join(repeated_words + generate_words(rng, n) + repeated_words)
        for n in (23, 25, 26)
    ]
    input_rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    result_df = evaluate_quality(
        with_conflicting_columns(documents(spark, input_rows)), DecisionList()
    )

    expected = [
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in input_rows
    ]
    actual = rows(result_df, "doc_id", *METRIC_COLUMNS, "kept")
    assert Counter(actual) == Counter((*row, not row[-1]) for row in expected)


def test_filtering_on_kept_tokenizes_text_only_once(spark):
    docs = materialize(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    rules = DecisionList(((Threshold("mean_word_length", True, 9),),))

    assert (
        get_physical_plan(evaluate_quality(docs, rules).where("kept")).count(
            "array_remove("
        )
        == 1
    )


def test_sequential_covering_recovers_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 4_000))))
    is_bad = ((features["a"] > 0.6) & (features["b"] <= 0.3)) | (features["c"] > 0.9)
    model = learn_decision_list(
        features, is_bad ^ (rng.random(4_000) < 0.03), min_support=20
    )

    actual = {
        frozenset((cond.statistic, cond.above, round(cond.value, 1)) for cond in rule)
        for rule in model.rules
    }
    assert actual == {
        frozenset({("a", True, 0.6), ("b", False, 0.3)}),
        frozenset({("c", True, 0.9)}),
    }


def test_reports_first_matching_rule(spark):
    narrow_rule = (Threshold("id", True, 1.5), Threshold("id", False, 2))
    broad_rule = (Threshold("id", True, 0),)
    result_df = spark.range(4).select(
        "id", DecisionList((narrow_rule, broad_rule)).first_match()
    )

    assert rows(result_df) == [
        (0, None),
        (1, "id > 0"),
        (2, "id > 1.5 and id <= 2"),
        (3, "id > 0"),
    ]


def test_learned_rules_outperform_fixed_thresholds_on_held_out_documents(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir)
    labels = read_table(spark, sample_dir, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    rules = learn_quality_rules(docs, labels.where(~is_held_out))

    held_out_df = evaluate_quality(docs, rules).join(
        labels.where(is_held_out), "doc_id"
    )
    predictions = (
        held_out_df.where("n_words >= 50")
        .select("kept", "base_failed", "quality")
        .toPandas()
    )
    accuracy = (predictions.kept == (predictions.quality == 1)).mean()
    assert accuracy > 0.95
    assert accuracy > (predictions.base_failed == (predictions.quality == 0)).mean()


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, None), (None, 0), (9, 0)], [(1, 0), (1, 1)]]
)
def test_learns_no_rules_without_examples_of_both_classes(spark, labels):
    docs = documents(spark, [(1, "one"), (1, "one"), (2, None)])

    assert (
        learn_quality_rules(
            docs, create_df(spark, "doc_id bigint, quality int", labels)
        ).rules
        == ()
    )


def test_handles_empty_input(spark):
    assert rows(evaluate_quality(documents(spark, []), DecisionList())) == []
