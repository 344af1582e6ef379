"""Find and remove passages that duplicate an earlier document, exactly or with small edits.

Documents are reduced to the seeds (short word n-grams) that they share with other documents (see
:mod:`clicktide.llm.seeds`). The first pass joins each seed to the lowest-id document containing it,
so the number of candidate pairs is linear rather than quadratic in the number of copies. Both texts
are then fetched, and their matches are chained and aligned (see :mod:`clicktide.llm.chaining`).

Earlier documents that each quote a fragment of a passage can cover all its seeds and mask its true
source. Later passes therefore look up every *bracket* (two seeds one passage length apart) that is
not yet fully covered: first in its earliest source, then in a sample of sources, and finally in all
earlier ones. All-pairs comparison is thus limited to documents that share a bracket but no passage.
For hot keys, these pairs are neither materialized nor shuffled: blocks of documents are compared
within tasks (see :mod:`clicktide.llm.crowds`).

In a cluster of near-duplicates, every edit adds brackets that nearly all members contain. No table
therefore lists every source of a common bracket: the early passes keep a sample, and the final pass
includes each source once, regardless of how many brackets it contains.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.arrays import split_batches, split_words
from clicktide.llm.chaining import PassageRule, find_shared_passages
from clicktide.llm.crowds import cross_join_blocks, find_candidate_sources
from clicktide.llm.frames import select_texts_by_id
from clicktide.llm.key_filter import KeyBloomFilter
from clicktide.llm.seeds import (
    FEW_HOLDERS,
    build_query_brackets,
    build_source_brackets,
    doc_bucket,
    find_source_stretches,
    find_likely_sources,
    find_shared_segments,
)
from clicktide.llm.text import replace_spans
from clicktide.operators.joins import (
    broadcast_if_small,
    lookup_join,
    shuffle_partitions,
    split_by_keys,
)
from clicktide.storage.workspace import materialize, short_lived_shuffles

_PASSAGE_COLUMNS = (
    "doc_id",
    "source_doc_id",
    "start",
    "end",
    "start_word",
    "end_word",
    "source_start_word",
    "source_end_word",
    "n_edits",
)
_PASSAGES = ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
_PAIR = ["doc_id", "source_doc_id"]
_STRETCHES = ["stretch", "source_stretch"]
# Code point and word offsets of a compared text in its document, and the word offset of its source.
_OFFSETS = ["offset", "word_offset", "source_word_offset"]
# Number of sources to try per bracket in each pass. None means all.
_HOLDERS_PER_PASS = (1, FEW_HOLDERS, None)
# A Bloom filter with this many keys has a false positive rate below 1%.
_KEYS_PER_PART = 2**21
# A seed starts up to roughly this many brackets, so at this cap a part has no more rows than seeds.
_MOST_PARTS = 64


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return one row per passage of ``doc_id`` that duplicates text in a lower ``source_doc_id``.

    ``start`` and ``end`` are code point offsets; ``start_word``, ``end_word``,
    ``source_start_word`` and ``source_end_word`` are word offsets. Ends are exclusive. ``n_edits``
    is the number of differing words and ``identity`` is the fraction that match. Passages may
    overlap but are never nested.

    Words are compared exactly and whitespace is ignored. Repeats within a document, null ids, and
    null or short texts produce no rows. Rows that share an id are copies of the same document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    with short_lived_shuffles(docs.sparkSession):
        passages = _drop_nested_passages(_run_search_passes(docs, rule))
    length = F.expr(
        "greatest(end_word - start_word, source_end_word - source_start_word)"
    )
    return passages.withColumn("identity", 1 - F.col("n_edits") / length)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return every row of ``docs`` with its passages removed from ``text``.

    Rows with no passages, including those with a null id or text, are unchanged and bypass the
    shuffle.
    """
    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    spans_by_doc = materialize(passages.groupBy("doc_id").agg(spans.alias("cuts")))
    matched, unmatched = split_by_keys(docs, spans_by_doc.select("doc_id"))
    cleaned_text = replace_spans(F.col("row.text"), F.col("cuts"), lambda _: F.lit(""))
    return unmatched.union(
        matched.select("doc_id", F.struct("*").alias("row"))
        .join(broadcast_if_small(spans_by_doc), "doc_id")
        .select(F.col("row").withField("text", cleaned_text).alias("row"))
        .select("row.*")
    )


def _run_search_passes(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Run all search passes and return the materialized passages, including nested ones."""
    segments = materialize(find_shared_segments(docs, rule))
    likely_pairs = materialize(find_likely_sources(segments, rule))
    passages = materialize(_compare(_join_full_texts(likely_pairs, docs), rule))

    queries = materialize(
        build_query_brackets(segments, rule, _get_covered_spans(passages))
    )
    source_brackets = _find_bracket_sources(queries, segments, rule)
    queries = _filter_with_earlier_source(queries, source_brackets)
    compared_pairs = []
    for n_sources in _HOLDERS_PER_PASS:
        queries = materialize(queries)
        if queries.isEmpty():
            break
        sources = materialize(
            _sample_sources(_filter_by_keys(source_brackets, queries), n_sources)
        )
        if n_sources is None:
            counts = sources.groupBy("key").agg(F.sum("n_holders").alias("count"))
            hot_keys = materialize(
                counts.where(F.col("count") > FEW_HOLDERS).select("key")
            )
            if not hot_keys.isEmpty():
                hot_queries, _ = split_by_keys(queries, hot_keys)
                _, cold_sources = split_by_keys(sources, hot_keys)
                hot_sources = find_source_stretches(
                    segments, rule, KeyBloomFilter(hot_queries)
                )
                blocks = _build_hot_key_blocks(
                    hot_queries, hot_sources, likely_pairs, compared_pairs, docs
                )
                passages = passages.union(materialize(_compare_blocks(blocks, rule)))
                sources = cold_sources
        candidates = lookup_join(
            queries.repartition("stretch"), sources, "key", spread_by="stretch"
        )
        pairs = (
            candidates.where("source_doc_id < doc_id")
            .select(*_PAIR, *_STRETCHES)
            .distinct()
        )
        for previous_pairs in [likely_pairs, *compared_pairs]:
            pairs = pairs.join(
                broadcast_if_small(previous_pairs), previous_pairs.columns, "left_anti"
            )
        compared_pairs.append(materialize(pairs.select(*_STRETCHES)))
        if not compared_pairs[-1].isEmpty():
            passages = passages.union(
                materialize(_compare(_join_excerpts(compared_pairs[-1], docs), rule))
            )
            if n_sources:
                queries = _filter_uncovered_brackets(queries, passages)
    return passages


def _find_bracket_sources(
    queries: DataFrame, segments: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find the sources that contain the query brackets.

    Large key sets are looked up in parts so that few Bloom filter false positives are shuffled.
    """
    keys = materialize(queries.select("key").distinct())
    n_parts = min(keys.count() // _KEYS_PER_PART + 1, _MOST_PARTS)
    parts = []
    for part in range(n_parts):
        in_part = F.pmod("key", n_parts) == part
        source_brackets = build_source_brackets(
            segments, rule, part, n_parts, KeyBloomFilter(queries.where(in_part))
        )
        matched, _ = split_by_keys(source_brackets, keys.where(in_part))
        parts.append(materialize(matched))
    return reduce(lambda acc, df: acc.union(df), parts)


def _get_covered_spans(passages: DataFrame) -> DataFrame:
    """Merge each document's passages into sorted, disjoint word ``spans``."""
    window = Window.partitionBy("doc_id").orderBy("start_word")
    previous_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = (
        passages.withColumn("opens", F.col("start_word") > previous_max_end)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("doc_id", "run")
        .agg(F.array(F.min("start_word"), F.max("end_word")).alias("span"))
    )
    spans = F.sort_array(F.collect_list("span")).alias("spans")
    return broadcast_if_small(materialize(covered.groupBy("doc_id").agg(spans)))


def _filter_uncovered_brackets(brackets: DataFrame, passages: DataFrame) -> DataFrame:
    """Keep the brackets that are not fully covered by their document's passages."""
    is_covered = F.expr(
        "exists(spans, span -> span[0] <= start_word AND end_word <= span[1])"
    )
    joined = brackets.join(_get_covered_spans(passages), "doc_id", "left")
    return joined.where(F.col("spans").isNull() | ~is_covered).drop("spans")


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    matched, _ = split_by_keys(df, materialize(keys.select("key").distinct()))
    return matched


def _filter_with_earlier_source(
    queries: DataFrame, source_brackets: DataFrame
) -> DataFrame:
    earliest_sources = materialize(
        source_brackets.groupBy("key").agg(F.min("source_doc_id").alias("earliest"))
    )
    queries, _ = split_by_keys(queries, earliest_sources.select("key"))
    joined = lookup_join(queries, earliest_sources, "key", spread_by="doc_id")
    return joined.where("earliest < doc_id").drop("earliest")


def _sample_sources(source_brackets: DataFrame, count: int | None) -> DataFrame:
    """Keep each key's earliest source in each of ``count`` document buckets, or all if ``None``."""
    if count is None:
        return source_brackets
    buckets = source_brackets.groupBy(
        "key", doc_bucket("source_doc_id", count).alias("class")
    )
    earliest_sources = buckets.agg(F.min("source_stretch").alias("source_stretch"))
    return earliest_sources.selectExpr(
        "key", "source_stretch", "source_stretch.doc_id AS source_doc_id"
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop nested passages. For equal spans, prefer the fewest edits, then the earliest source."""
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start_word", F.desc("end_word"), "n_edits", "source_doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_max_end = F.coalesce(F.max("end_word").over(preceding_window), F.lit(0))
    return (
        passages.withColumn("reach", previous_max_end)
        .where("end_word > reach")
        .drop("reach")
    )


def _join_full_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach both texts to each pair with a salted join, replicating a source per salt in use."""
    pairs = pairs.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), shuffle_partitions(pairs))
    )
    salted_keys = materialize(pairs.select("source_doc_id", "salt").distinct())
    sources = select_texts_by_id(docs, salted_keys.select("source_doc_id")).toDF(
        "source_doc_id", "source_text"
    )
    targets = select_texts_by_id(docs, pairs.select("doc_id")).join(
        broadcast_if_small(pairs), "doc_id"
    )
    text_pairs = targets.join(
        sources.join(broadcast_if_small(salted_keys), "source_doc_id"),
        salted_keys.columns,
    )
    return text_pairs.drop("salt").withColumns(dict.fromkeys(_OFFSETS, F.lit(0)))


def _join_excerpts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach both excerpts to each pair, to avoid shuffling a long document once per pair."""
    excerpts = _extract_excerpts(
        pairs.select(F.explode(F.array(*_STRETCHES)).alias("stretch")), docs
    )
    sources = excerpts.selectExpr("stretch AS source_stretch", "text AS source_text")
    pairs = pairs.repartition(shuffle_partitions(pairs))
    targets = lookup_join(pairs, excerpts, "stretch", spread_by="source_stretch")
    return lookup_join(
        targets, sources, "source_stretch", spread_by="stretch"
    ).selectExpr(
        "stretch.doc_id AS doc_id",
        "source_stretch.doc_id AS source_doc_id",
        "text",
        "source_text",
        "offset",
        "stretch.start AS word_offset",
        "source_stretch.start AS source_word_offset",
    )


def _build_hot_key_blocks(
    queries: DataFrame,
    hot_sources: DataFrame,
    likely_pairs: DataFrame,
    compared_pairs: list[DataFrame],
    docs: DataFrame,
) -> DataFrame:
    """Build comparison blocks that contain each stretch once, with its text.

    Each target stretch also lists the sources it has already been compared with.
    """
    keys = F.collect_set("key").alias("keys")
    targets = materialize(queries.groupBy("doc_id", "stretch").agg(keys))
    sources = materialize(hot_sources)
    excerpts = _extract_excerpts(
        targets.select("stretch").union(sources.select("stretch")), docs
    )
    compared_docs = likely_pairs.groupBy("doc_id").agg(
        F.collect_list("source_doc_id").alias("met_docs")
    )
    by_stretch = reduce(lambda acc, df: acc.union(df), compared_pairs).groupBy(
        "stretch"
    )
    compared_hashes = by_stretch.agg(
        F.collect_list(F.xxhash64("source_stretch")).alias("met_names")
    )
    targets = targets.join(compared_docs, "doc_id", "left").join(
        compared_hashes, "stretch", "left"
    )
    sources = sources.withColumn("name", F.xxhash64("stretch"))
    return cross_join_blocks(
        targets.join(excerpts, "stretch"), sources.join(excerpts, "stretch")
    )


def _extract_excerpts(stretches: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each distinct ``stretch`` with its ``text`` and code point ``offset``."""
    by_doc = stretches.groupBy(F.col("stretch.doc_id").alias("doc_id"))
    doc_stretches = materialize(by_doc.agg(F.collect_set("stretch").alias("stretches")))
    texts = select_texts_by_id(docs, doc_stretches.select("doc_id")).join(
        broadcast_if_small(doc_stretches), "doc_id"
    )
    schema = "stretch struct<doc_id long, start int, end int>, text string, offset long"
    return materialize(texts.mapInArrow(_extract_excerpt_batches, schema))


def _extract_excerpt_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words, stretches = split_words(batch["text"]), batch["stretches"].flatten()
        rows = np.repeat(np.arange(len(batch)), batch["stretches"].value_lengths())
        start_words, end_words = (
            words.bounds[rows] + stretches.field(name).to_numpy()
            for name in ("start", "end")
        )
        starts, ends = (
            words.starts[start_words],
            words.ends[np.minimum(end_words, words.bounds[rows + 1]) - 1],
        )
        texts = [words.data[start:end].tobytes() for start, end in zip(starts, ends)]
        yield pa.record_batch(
            {
                "stretch": stretches,
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "offset": words.code_points_before(rows, starts),
            }
        )


def _compare(text_pairs: DataFrame, rule: PassageRule) -> DataFrame:
    return text_pairs.mapInArrow(
        lambda batches: _align_batches(batches, rule), _PASSAGES
    )


def _compare_blocks(blocks: DataFrame, rule: PassageRule) -> DataFrame:
    """Align each stretch against a block of sources, keeping only the outermost passages."""
    sort_keys = [
        (name, "ascending") for name in ("start_word", "n_edits", "source_doc_id")
    ]
    sort_keys.insert(1, ("end_word", "descending"))

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs in find_candidate_sources(batches, rule):
            passages = pa.Table.from_batches(_align_batches([pairs], rule)).sort_by(
                sort_keys
            )
            running_max_end = np.maximum.accumulate(passages["end_word"].to_numpy())
            yield from passages.filter(
                np.diff(running_max_end, prepend=0) > 0
            ).to_batches()

    return blocks.mapInArrow(compare_partition, _PASSAGES)


def _align_batches(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", "source_text"):
        words, source_words = split_words(batch["text"]), split_words(
            batch["source_text"]
        )
        passages = [
            (row, *passage)
            for row in range(len(batch))
            for passage in find_shared_passages(
                words.hashes[words.of_text(row)],
                source_words.hashes[source_words.of_text(row)],
                rule,
            )
        ]
        rows, starts, ends, *source_bounds, edits = (
            np.array(passages, np.int64).reshape(-1, 6).T
        )
        ids = [batch[name].take(rows) for name in _PAIR]
        offset, word_offset, source_offset = (
            batch[name].to_numpy()[rows] for name in _OFFSETS
        )
        positions = [
            offset
            + words.code_points_before(rows, words.starts[words.bounds[rows] + starts]),
            offset
            + words.code_points_before(rows, words.ends[words.bounds[rows] + ends - 1]),
            word_offset + starts,
            word_offset + ends,
            *(source_offset + bound for bound in source_bounds),
        ]
        yield pa.record_batch([*ids, *positions, edits], _PASSAGE_COLUMNS)
