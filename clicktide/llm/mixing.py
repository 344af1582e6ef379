"""Mix sources to target weights by Pareto order sampling (Rosen, 1997).

If a source's target is 1.4 times its size, every document gets one guaranteed copy. For the
remaining 0.4, documents are ranked by random odds divided by their inclusion odds, and sampled in
rank order. The sample size is fixed in words, so it misses the target by at most half a document,
which Bernoulli sampling cannot guarantee.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.frames import hash_uniform
from clicktide.llm.text import text_or_empty, words
from clicktide.operators.joins import broadcast_if_small, lookup_join
from clicktide.settings import require_positive
from clicktide.storage.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Rank buckets per unit of log odds. No bucket holds much more than 1/2,000 of its source.
_BUCKETS_PER_LOG_ODDS = 512


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's number of ``copies`` in the mix and their total word count, ``taken``.

    The other columns are ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
    Sizes are in words. ``budget`` times the total word count is allocated to sources by weight, and
    any excess over ``max_copies`` times a source's size is redistributed to the others. ``weights``
    maps sources to weights (missing sources get 0), or is a sequence assigned round-robin to the
    sorted sources, nulls last.

    The probability of an extra copy is proportional to ``preference``, an expression on ``docs``.
    It defaults to the log of the size, which favours full texts over stubs. Documents with a null
    or non-positive preference are sampled last. Random draws depend only on ``seed`` and
    ``doc_id``.

    A null source is treated as a separate source. A null or blank text has size 0 and gets only the
    guaranteed copies. Duplicate rows are all counted and are sampled together, as are rows with a
    null id and the same source and size. Empty input produces an empty plan.
    """
    require_positive(budget=budget, max_copies=max_copies)
    size = F.size(words(text_or_empty())).cast("long")
    score = F.greatest(F.log1p(size) if preference is None else preference, F.lit(0.0))
    stats = materialize(
        docs.select("doc_id", "source", size.alias("size"), score.alias("liking"))
    )
    # Wrap the source in a struct to make the join key null-safe.
    stats = stats.withColumn("group", F.struct("source"))
    sources = stats.groupBy("group").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimals so that the total does not depend on row order.
        F.sum((F.col("size") * F.col("liking")).cast("decimal(28,6)"))
        .cast("double")
        .alias("mass"),
    )
    targets = materialize(_allocate_budget(sources, weights, budget, max_copies))

    base_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    planned = lookup_join(stats, targets, "group", spread_by="doc_id").withColumns(
        {
            "certain": base_copies,
            "to_draw": F.col("target") - base_copies * F.col("source_size"),
        }
    )
    copies = F.col("certain") + F.col("drawn").cast("long")
    return _mark_sampled_rows(planned.withColumn("rank", _pareto_rank(seed))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its planned number of copies, preserving ``doc_id``.

    Rows with the same id and source, including nulls, get the maximum planned for any of them.
    """
    counts = plan.groupBy("doc_id", "source").agg(
        F.max("copies").cast("int").alias("copies")
    )
    counts = broadcast_if_small(materialize(counts.where("copies > 0")))
    join_condition = [docs[key].eqNullSafe(counts[key]) for key in ("doc_id", "source")]
    row = F.struct(docs["*"])
    return docs.join(counts, join_condition).select(
        F.inline(F.array_repeat(row, counts["copies"]))
    )


def _allocate_budget(
    sources: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_copies`` times its size."""
    weighted = materialize(_with_weights(sources, weights))
    allocation = F.col("weight") * _solve_words_per_weight(weighted, budget, max_copies)
    target = F.least((F.col("source_size") * max_copies).cast("double"), allocation)
    return weighted.select("group", "source_size", "mass", target.alias("target"))


def _solve_words_per_weight(
    weighted: DataFrame, budget: float, max_copies: int
) -> float:
    """Find the number of words per unit of weight by water-filling.

    The excess from capped sources is redistributed until no further source reaches its cap. Each
    iteration collects at most two rows per distinct weight. It halves either the excess or the
    uncapped weight, so few iterations are needed even for millions of sources.
    """
    words_per_weight = 0.0
    while True:
        is_capped = (
            F.col("source_size") * max_copies <= F.col("weight") * words_per_weight
        )
        totals = (
            weighted.groupBy("weight", is_capped.alias("is_capped"))
            .agg(F.count("*").alias("n_sources"), F.sum("source_size").alias("words"))
            .collect()
        )
        capped_words = max_copies * sum(row.words for row in totals if row.is_capped)
        remaining_words = budget * sum(row.words for row in totals) - capped_words
        uncapped_weight = math.fsum(
            row.n_sources * row.weight for row in totals if not row.is_capped
        )
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or min(values) < 0:
        raise ValueError("weights must be given and must not be negative")
    if isinstance(weights, Mapping):
        names = F.array(
            *[F.struct(F.lit(name).cast("string").alias("source")) for name in weights]
        )
        weight_index = F.array_position(names, F.col("group")) - 1
    else:
        sources = _index_sources(sources)
        weight_index = F.col("number") % len(values)
    weight = F.coalesce(F.get(F.lit(values), weight_index.cast("int")), F.lit(0.0))
    return sources.withColumn("weight", weight)


def _index_sources(sources: DataFrame) -> DataFrame:
    """Add a zero-based ``number`` in source order, nulls last. Each task sorts one partition."""
    order = F.col("group.source").asc_nulls_last()
    partitioned = sources.repartitionByRange(order)
    with_partition_id = materialize(
        partitioned.withColumn("part", F.spark_partition_id())
    )
    sizes = dict(with_partition_id.groupBy("part").count().collect())
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    local_index = (
        F.row_number().over(Window.partitionBy("part").orderBy(order)).cast("long") - 1
    )
    return with_partition_id.withColumn(
        "number", F.get(F.lit(list(offsets)), "part") + local_index
    )


def _pareto_rank(seed: int) -> Column:
    """Return the odds ratio q = (u/(1-u)) / (p/(1-p)) as q/(1+q), preserving order in [0, 1]."""
    raw_prob = F.try_divide(F.col("to_draw") * F.col("liking"), F.col("mass"))
    prob = F.least(F.coalesce(raw_prob, F.lit(0.0)), F.lit(1.0))
    # Keep inclusion probabilities away from exactly 0 and 1, where all ranks would tie.
    prob = prob * (1 - 2e-9) + 1e-9
    uniform = hash_uniform("doc_id", F.lit(seed))
    return uniform * (1 - prob) / (uniform * (1 - prob) + prob * (1 - uniform))


def _mark_sampled_rows(ranked: DataFrame) -> DataFrame:
    """Set ``drawn`` on the prefix of each source's ranking that is closest to ``to_draw`` words.

    Ranks are split into equal-width buckets by log odds ratio. Cumulative bucket totals give the
    number of words before each bucket, so buckets can be sorted independently.
    """
    log_odds = F.log(F.col("rank") + 1e-18) - F.log(1 - F.col("rank") + 1e-18)
    ranked = ranked.withColumn("range", F.floor(log_odds * _BUCKETS_PER_LOG_ODDS))
    cumulative_words = F.sum("words").over(Window.partitionBy("group").orderBy("range"))
    bucket_offsets = (
        ranked.groupBy("group", "range")
        .agg(F.sum("size").alias("words"))
        .select("group", "range", (cumulative_words - F.col("words")).alias("earlier"))
    )
    window = Window.partitionBy("group", "range").orderBy("rank", "doc_id", "size")
    tied_words = F.sum("size").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    midpoint = F.col("earlier") + F.sum("size").over(window) - tied_words / 2
    return ranked.join(bucket_offsets, ["group", "range"]).withColumn(
        "drawn", (F.col("size") > 0) & (midpoint <= F.col("to_draw"))
    )
