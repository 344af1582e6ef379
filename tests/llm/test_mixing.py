import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicktide.llm.frames import hash_uniform
from clicktide.llm.mixing import apply_mix, plan_mix
from clicktide.streaming.runtime import with_default_conf
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows

SOURCE_SIZES = {"big": 600, "B": 12, "a": 90, "é": 150, "": 40, "tiny": 1, None: 60}


def reference_mixing_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        remaining = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: max_copies * sizes[source]
            for source in uncapped
            if shares[source] > max_copies * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    texts = [
        ("w " * rng.randint(1, 200), source)
        for source, n in SOURCE_SIZES.items()
        for _ in range(n)
    ]
    texts += [(text, "a") for text in EDGE_CASE_TEXTS] + [
        (None, "wordless"),
        ("w " * 30_000, "big"),
    ]
    records = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    return with_conflicting_columns(documents(spark, records, "source string"))


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, (3, 1, 2), budget=1.5).cache()


def test_targets_redistribute_excess_from_capped_sources(docs, plan):
    sizes = Counter()
    for text, source in rows(docs, "text", "source"):
        sizes[source] += len(words_of(text))
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}

    assert dict(rows(plan, "source", "source_size")) == sizes
    assert dict(rows(plan, "source", "target")) == pytest.approx(
        reference_mixing_targets(sizes, weights, 1.5, 2)
    )


@pytest.mark.parametrize("budget", [1.9, 2.5])
def test_targets_match_reference_for_many_sources_across_partitions(spark, budget):
    sizes = {f"site{n:04}": 1 + n * n % 97 for n in range(2_000)} | {None: 50_000}
    records = [
        (n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())
    ]
    with with_default_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = plan_mix(documents(spark, records, "source string"), (3, 1, 2), budget)

    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sizes)}
    assert dict(rows(plan, "source", "target")) == pytest.approx(
        reference_mixing_targets(sizes, weights, budget, 2)
    )


def test_sample_is_pareto_ranking_prefix_closest_to_target(plan):
    by_source = defaultdict(list)
    for row in (
        plan.where("size > 0")
        .withColumn("u", hash_uniform("doc_id", F.lit(0)))
        .collect()
    ):
        by_source[row.source].append(row)

    for group in by_source.values():
        base_copies, remainder = divmod(group[0].target, group[0].source_size)
        total_weight = sum(row.size * math.log1p(row.size) for row in group)
        probs = {
            row: min(1 - 1e-9, 1e-9 + remainder * math.log1p(row.size) / total_weight)
            for row in group
        }
        cumulative_size = 0
        for row in sorted(
            group, key=lambda row: row.u / (1 - row.u) * (1 / probs[row] - 1)
        ):
            assert row.copies == base_copies + (
                cumulative_size + row.size / 2 <= remainder
            )
            assert row.taken == row.copies * row.size <= 2 * row.size
            cumulative_size += row.size
        abs_error = abs(sum(row.taken for row in group) - group[0].target)
        assert abs_error <= max(row.size for row in group) / 2


def test_plan_depends_on_seed_but_not_partitioning(docs, plan):
    assert rows(plan_mix(docs.repartition(5), (3, 1, 2), budget=1.5)) == rows(plan)
    assert rows(plan_mix(docs, (3, 1, 2), budget=1.5, seed=1)) != rows(plan)


def test_sampling_rate_is_proportional_to_preference(spark):
    docs = spark.range(6_000).selectExpr("id AS doc_id", "'w' AS text", "'s' AS source")
    plan = plan_mix(docs, [1], budget=0.4, preference=F.col("doc_id") % 3)

    rates = rows(plan.groupBy(F.col("doc_id") % 3).avg("copies"))
    assert [rate for _, rate in rates] == pytest.approx([0, 0.4, 0.8], abs=0.03)


def test_apply_mix_replicates_full_rows(docs, plan):
    mixed_df = apply_mix(docs, plan)

    assert mixed_df.columns == docs.columns
    assert rows(mixed_df.groupBy("doc_id").count()) == rows(
        plan.where("copies > 0"), "doc_id", "copies"
    )


def test_named_weights_with_nulls_and_duplicate_rows(spark):
    records = [
        (1, "a b", "kept"),
        (1, "a b", "kept"),
        (None, "c d e f", None),
        (2, "g h", "unnamed"),
    ]
    docs = documents(spark, records, "source string")
    plan = plan_mix(docs, {"kept": 1, None: 1, "absent": 5}, budget=3)

    assert rows(plan, "doc_id", "target", "copies") == [
        (None, 8, 2),
        (1, 8, 2),
        (1, 8, 2),
        (2, 0, 0),
    ]
    assert rows(apply_mix(docs, plan), "doc_id") == [(None,)] * 2 + [(1,)] * 4


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], "source string")

    assert rows(apply_mix(docs, plan_mix(docs, [1]))) == []
