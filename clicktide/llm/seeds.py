"""Find seeds shared between documents and build the join keys used to look up passage sources.

There is about one seed per word, too many for a row each. Seeds are shuffled as compressed blocks,
first bucketed by seed hash and then, if shared, by document. Adjacent seeds that occur in the same
documents are merged into a *segment*, so a common line counts roughly once.
Hash collisions can only add candidates.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import (
    sizes_to_offsets,
    ngram_hashes,
    chunk_slices,
    concat_ranges,
    mix64,
    split_batches,
    split_words,
)
from clicktide.llm.chaining import PassageRule
from clicktide.llm.frames import hash_uniform
from clicktide.llm.key_filter import KeyBloomFilter
from clicktide.storage.workspace import materialize

# Bracket keys with more sources than this keep only representatives, not one row per source.
FEW_HOLDERS = 16

_TEXT_BYTES_PER_BUCKET = 2**22
_SEEDS_PER_DELIVERY = 2**20
# Seeds are larger than the stored text, so they are shuffled in this many shards, one at a time.
_SEED_PARTS = 2
_SEGMENTS_PER_PORTION = 2**14
_HOLDERS_AT_ONCE = 2**18
# A seed found in at least _CROWDED_COUNT sampled documents is hot and would skew its bucket.
_SAMPLED_SHARE = 2**-11
_CROWDED_COUNT = 128
_MOST_CROWDED = 2**20
_UNKNOWN_HOLDER = np.iinfo(np.int64).min
_ROUNDING_MARGIN = 0.01

_SEED = np.dtype([("doc_id", "i8"), ("position", "i4"), ("seed", "u4")])
# ``holder`` is the lowest id of any document containing the seed; ``company`` hashes all such ids.
_SHARED = np.dtype(
    [("doc_id", "i8"), ("position", "i4"), ("holder", "i8"), ("company", "i2")]
)
_PARCELS = "bucket long, size long, data binary"
_BRACKETS = "doc_id long, key long, start int, end int, start_word int, end_word int"
_HOLDERS = "key long, class int, doc_id long, start int, end int, n_holders long"
_FIELDS = ("first", "last", "holder", "company")
_LISTS = "first array<int>, last array<int>, holder array<long>, company array<short>"
_SEGMENTS = f"doc_id long, {_LISTS}"
_STRETCHES = f"doc_id long, start int, end int, n_keys long, {_LISTS}"

# Takes keys and their document ids, and returns the indices of the keys to keep.
_KeyPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_shared_segments(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each document's segments: ``first`` and ``last`` seed, ``holder`` and ``company``."""
    text_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = text_bytes // _TEXT_BYTES_PER_BUCKET + 1
    hot_seeds = _find_hot_seeds(docs, rule)
    n_shards = min(_SEED_PARTS, n_buckets)

    def find_shared_seeds(shard: int) -> DataFrame:
        blocks = docs.mapInArrow(
            lambda batches: _build_seed_blocks(
                batches, rule, n_buckets, hot_seeds, shard, n_shards
            ),
            _PARCELS,
        ).groupBy("bucket")
        shared = blocks.applyInArrow(
            lambda bucket: _filter_shared_seeds(bucket, n_buckets), _PARCELS
        )
        return materialize(shared) if n_shards > 1 else shared

    all_shared = reduce(
        lambda acc, df: acc.union(df), map(find_shared_seeds, range(n_shards))
    )
    return all_shared.groupBy("bucket").applyInArrow(
        _merge_seeds_into_segments, _SEGMENTS
    )


def find_likely_sources(segments: DataFrame, rule: PassageRule) -> DataFrame:
    """Return document pairs where seeds first seen in ``source_doc_id`` span a passage's length."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, (row, first, last, min_doc, _) in _flatten_segments(batches):
            doc = docs["doc_id"].to_numpy()[row]
            order = np.lexsort((min_doc, doc))
            order = order[((min_doc < doc) & (min_doc != _UNKNOWN_HOLDER))[order]]
            doc = doc[order]
            first = first[order]
            last = last[order]
            min_doc = min_doc[order]
            group_starts = np.flatnonzero(
                _is_group_start(doc, min_doc) | _follows_gap(first, last, rule)
            )
            spans = np.maximum.reduceat(last, group_starts) - first[group_starts]
            matches = group_starts[spans + _max_overhang(rule) >= rule.min_words]
            yield pa.record_batch(
                {"doc_id": doc[matches], "source_doc_id": min_doc[matches]}
            )

    return segments.mapInArrow(
        generate_pairs, "doc_id long, source_doc_id long"
    ).distinct()


def build_query_brackets(
    segments: DataFrame, rule: PassageRule, covered_spans: DataFrame | None = None
) -> DataFrame:
    """Return the ``key``, ``start_word`` and ``end_word`` of each query-side bracket.

    A *bracket* is a pair of segments one passage length apart; here both must also occur in an
    earlier document. It is up to one gap longer than ``min_words``, so brackets cover any passage.
    Its ``stretch`` holds the ``doc_id``, ``start`` and ``end`` of the word range that the passage
    could span.

    Brackets inside a document's ``spans`` in ``covered_spans`` are excluded. Those spans must be
    sorted and disjoint.
    """

    def generate_brackets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs, columns in _flatten_segments(batches):
            row, _, _, min_doc, _ = columns
            seen_earlier = min_doc < docs["doc_id"].to_numpy()[row]
            repeated = [column[seen_earlier] for column in columns]
            brackets = _build_brackets(
                repeated, rule.min_words, _max_bracket_length(rule), rule
            )
            if "spans" in docs.column_names:
                brackets = brackets.filter(~_is_within_spans(brackets, docs["spans"]))
            yield brackets.set_column(0, "doc_id", docs["doc_id"].take(brackets["row"]))

    if covered_spans is not None:
        segments = segments.join(covered_spans, "doc_id", "left")
    return _with_stretch(segments.mapInArrow(generate_brackets, _BRACKETS))


def build_source_brackets(
    segments: DataFrame,
    rule: PassageRule,
    shard: int = 0,
    n_shards: int = 1,
    key_filter: KeyBloomFilter | None = None,
) -> DataFrame:
    """Return ``key`` and ``source_stretch`` at every length that can match a bracket after edits.

    A key with up to :data:`FEW_HOLDERS` sources gets one row per source. Above that, the first
    source in each :func:`doc_bucket` represents the rest. Either way, ``n_holders`` sums to the
    number of sources.

    Only sources that pass ``key_filter`` are counted. The output is limited to keys where
    ``key % n_shards == shard``.
    """

    def select_keys(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        indices = (
            key_filter.passing(keys, doc_ids) if key_filter else np.arange(len(keys))
        )
        return indices[keys[indices] % n_shards == shard]

    def generate_brackets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs, columns in _flatten_segments(batches):
            brackets = _build_source_bracket_batch(docs, columns, rule, select_keys)
            yield pa.record_batch(
                {
                    "key": brackets["key"],
                    "class": docs["class"].take(brackets["row"]),
                    "doc_id": docs["doc_id"].take(brackets["row"]),
                    "start": brackets["start"],
                    "end": brackets["end"],
                    "n_holders": np.ones(len(brackets), np.int64),
                }
            )

    bucketed = segments.withColumn("class", doc_bucket("doc_id", FEW_HOLDERS))
    per_task = bucketed.mapInArrow(
        lambda batches: _compact_source_batches(generate_brackets(batches)), _HOLDERS
    )
    sources = (
        per_task.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_compact_source_batches, _HOLDERS)
    )
    return _with_stretch(sources).selectExpr(
        "doc_id AS source_doc_id", "key", "stretch AS source_stretch", "n_holders"
    )


def doc_bucket(doc_id: str, n_buckets: int) -> Column:
    """Hash each document into one of ``n_buckets`` buckets of roughly equal size."""
    return F.pmod(F.xxhash64(doc_id), n_buckets).cast("int")


def find_source_stretches(
    segments: DataFrame, rule: PassageRule, key_filter: KeyBloomFilter
) -> DataFrame:
    """Return each ``stretch`` that has brackets passing ``key_filter``, along with its segments.

    ``n_keys`` counts those brackets. Each segment starts dozens of them, so they are not stored;
    :func:`extract_source_keys` recomputes them.
    """

    def generate_stretches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs, columns in _flatten_segments(batches):
            brackets = _build_source_bracket_batch(
                docs, columns, rule, key_filter.passing
            )
            group_starts = np.flatnonzero(
                _is_group_start(
                    brackets["row"].to_numpy(), brackets["start"].to_numpy()
                )
            )
            row, start, end = (
                brackets[name].to_numpy()[group_starts]
                for name in ("row", "start", "end")
            )
            positions = (columns[0] << 32) + columns[1]
            low, high = (
                positions.searchsorted((row << 32) + word) for word in (start, end)
            )
            offsets, indices = sizes_to_offsets(high - low), concat_ranges(
                low, high - low
            )
            lists = [
                pa.ListArray.from_arrays(offsets, field[indices])
                for field in columns[1:]
            ]
            yield pa.record_batch(
                [
                    docs["doc_id"].take(row),
                    start,
                    end,
                    np.diff(group_starts, append=len(brackets)),
                    *lists,
                ],
                ["doc_id", "start", "end", "n_keys", *_FIELDS],
            )

    return _with_stretch(segments.mapInArrow(generate_stretches, _STRETCHES))


def extract_source_keys(
    stretches: pa.RecordBatch, rule: PassageRule, select_keys: _KeyPredicate
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected keys of :func:`find_source_stretches` rows in order, and per-row counts."""
    keys, sizes = [], []
    for chunk, columns in _flatten_segments([stretches]):
        brackets = _build_source_bracket_batch(chunk, columns, rule, select_keys)
        keys.append(brackets["key"].to_numpy())
        sizes.append(np.bincount(brackets["row"].to_numpy(), minlength=len(chunk)))
    return np.concatenate(keys), np.concatenate(sizes)


def _build_source_bracket_batch(
    docs: pa.RecordBatch,
    segments: list[np.ndarray],
    rule: PassageRule,
    select_keys: _KeyPredicate,
) -> pa.RecordBatch:
    ids = docs["doc_id"].to_numpy()
    min_length = math.floor(rule.min_words * rule.min_identity)
    max_length = math.ceil(
        _max_bracket_length(rule) / max(rule.min_identity, 1 / (rule.max_gap + 1))
    )
    return _build_brackets(
        segments,
        min_length,
        max_length,
        rule,
        lambda keys, rows: select_keys(keys, ids[rows]),
    )


def _compact_source_batches(
    holders: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`_select_representative_sources` in bounded memory.

    The buffer is flushed once compaction no longer shrinks it enough.
    """
    buffer, n_rows = [], 0
    for batch in holders:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _HOLDERS_AT_ONCE:
            buffer = [_select_representative_sources(buffer)]
            n_rows = len(buffer[0])
            if 2 * n_rows >= _HOLDERS_AT_ONCE:
                yield buffer.pop()
                n_rows = 0
    if n_rows:
        yield _select_representative_sources(buffer)


def _select_representative_sources(holders: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Deduplicate sources. Frequent keys keep only the first source per bucket, with its total."""
    names = holders[0].column_names
    columns = [
        np.concatenate([batch[name].to_numpy() for batch in holders]) for name in names
    ]
    order = np.lexsort(columns[3::-1])
    order = order[_is_group_start(*(column[order] for column in columns[:4]))]
    key, buckets, *_, counts = columns = [column[order] for column in columns]
    is_new_key = _is_group_start(key)
    totals = np.add.reduceat(counts, np.flatnonzero(is_new_key))[
        np.cumsum(is_new_key) - 1
    ]
    selected = np.flatnonzero((totals <= FEW_HOLDERS) | _is_group_start(key, buckets))
    representatives = [column[selected] for column in columns[:-1]]
    return pa.record_batch([*representatives, np.add.reduceat(counts, selected)], names)


def _is_within_spans(brackets: pa.RecordBatch, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the brackets that are contained in one of their row's spans."""
    span_rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (span_rows << 32) + spans.flatten().flatten().to_numpy().reshape(
        -1, 2
    ).T
    row, start, end = (
        brackets[name].to_numpy() for name in ("row", "start_word", "end_word")
    )
    span_end = np.append(-1, ends)[starts.searchsorted((row << 32) + start, "right")]
    return (row << 32) + end <= span_end


def _with_stretch(brackets: DataFrame) -> DataFrame:
    return brackets.withColumn("stretch", F.struct("doc_id", "start", "end")).drop(
        "start", "end"
    )


def _max_overhang(rule: PassageRule) -> int:
    """Return how much longer a passage can be than the distance between its outermost seeds."""
    return rule.seed_words + 2 * (rule.seed_window - 1)


def _max_bracket_length(rule: PassageRule) -> int:
    return rule.min_words + rule.max_gap + _max_overhang(rule) - 1


def _follows_gap(first: np.ndarray, last: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Return a mask of the segments too far from their predecessor to be in the same passage."""
    return first - np.roll(last, 1) > rule.max_gap + _max_overhang(rule)


def _build_brackets(
    segments: list[np.ndarray],
    min_length: int,
    max_length: int,
    rule: PassageRule,
    select_keys: _KeyPredicate | None = None,
) -> pa.RecordBatch:
    row, first, last, min_doc, doc_set_hash = segments
    min_dist = min_length - _max_overhang(rule)
    max_dist = max_length - rule.seed_words
    is_stretch_start = _is_group_start(row) | _follows_gap(first, last, rule)
    stretch = np.cumsum(is_stretch_start) - 1
    margin = rule.seed_window - 1
    starts = np.maximum(first[is_stretch_start] - margin, 0)[stretch]
    ends = last[np.roll(is_stretch_start, -1)][stretch] + rule.seed_words + margin
    # Put the stretch index in the high bits so each binary search stays within its own stretch.
    packed_first = (stretch << 32) + first
    packed_last = (stretch << 32) + last
    low = np.maximum(
        packed_last.searchsorted(packed_first + min_dist), np.arange(len(row))
    )
    density_bounds = _find_density_bounds(stretch, first, last, rule)
    high = np.minimum(
        packed_first.searchsorted(packed_last + max_dist, "right"), density_bounds
    )
    counts = np.maximum(high - low, 0)
    left = np.repeat(np.arange(len(row)), counts)
    right = concat_ranges(low, counts)
    segment_hashes = mix64(
        mix64(min_doc.view(np.uint64)) + doc_set_hash.view(np.uint16)
    )
    keys = (mix64(segment_hashes)[left] + segment_hashes[right]).view(np.int64)
    if select_keys:
        selected = select_keys(keys, row[left])
        keys = keys[selected]
        left = left[selected]
        right = right[selected]
    return pa.record_batch(
        {
            "row": row[left],
            "key": keys,
            "start": starts[left],
            "end": ends[left],
            "start_word": np.maximum(first[left], first[right] - max_dist),
            "end_word": np.minimum(last[right], last[left] + max_dist)
            + rule.seed_words,
        }
    )


def _find_density_bounds(
    stretch: np.ndarray, first: np.ndarray, last: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return, per segment, the exclusive upper bound on segments that can share a passage with it.

    An edit invalidates at most ``seed_words`` seeds, so both copies of a passage retain a minimum
    density of shared seeds (the q-gram lemma). Chance matches in a large corpus are mostly sparser.
    """
    min_density = 1 - rule.seed_words * (1 - rule.min_identity)
    if min_density <= 0 or rule.seed_window > 1:
        return np.full(len(first), len(first))
    seed_offsets = sizes_to_offsets(last - first + 1)
    # Shift each stretch far below the previous one so the running min and max reset per stretch.
    shift = stretch * (seed_offsets[-1] + last.max(initial=0) + rule.seed_words)
    prefix_min = np.minimum.accumulate(seed_offsets[:-1] - min_density * first - shift)
    suffix_max = np.maximum.accumulate(
        (seed_offsets[1:] - min_density * last - shift)[::-1]
    )
    threshold = (
        prefix_min
        + min_density * rule.seed_words
        - (rule.seed_words - 1)
        - _ROUNDING_MARGIN
    )
    return len(first) - suffix_max.searchsorted(threshold)


def _flatten_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield chunks of whole rows, with flat arrays of each segment's row index and fields."""
    for batch in batches:
        sizes = pc.list_value_length(batch["first"]).to_numpy()
        for row_slice in chunk_slices(sizes, _SEGMENTS_PER_PORTION):
            chunk = batch[row_slice]
            row = np.repeat(np.arange(len(chunk)), sizes[row_slice])
            yield chunk, [row, *(chunk[name].flatten().to_numpy() for name in _FIELDS)]


def _extract_minimizers(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the document id, position and hash of each minimizer (smallest k-mer in a window)."""
    window = rule.seed_window
    for batch in split_batches(batches, "text"):
        words = split_words(batch["text"])
        kmers = ngram_hashes(words.hashes, rule.seed_words) | np.uint64(1)
        if len(kmers) < window:
            continue
        minima = _sliding_reduce(np.minimum, kmers, window)
        minima = minima * (
            words.remaining()[: len(minima)] >= rule.seed_words + window - 1
        )
        selected = np.flatnonzero(
            kmers == _sliding_reduce(np.maximum, np.pad(minima, window - 1), window)
        )
        rows = np.repeat(np.arange(len(batch)), np.diff(words.bounds))[selected]
        yield batch["doc_id"].to_numpy()[rows], selected - words.bounds[rows], kmers[
            selected
        ]


def _find_hot_seeds(docs: DataFrame, rule: PassageRule) -> np.ndarray:
    """Find seeds frequent enough to be treated as shared without grouping their occurrences."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, _, seeds in _extract_minimizers(batches, rule):
            yield pa.record_batch({"doc_id": doc, "seed": seeds.view(np.int64)})

    sampled = docs.where(hash_uniform("doc_id") < _SAMPLED_SHARE)
    doc_seeds = sampled.mapInArrow(extract_seeds, "doc_id long, seed long").distinct()
    frequent = doc_seeds.groupBy("seed").count().where(F.col("count") >= _CROWDED_COUNT)
    hot_seeds = frequent.orderBy(F.desc("count"), "seed").limit(_MOST_CROWDED).toArrow()
    return hot_seeds["seed"].to_numpy().view(np.uint64)


def _build_seed_blocks(
    batches: Iterator[pa.RecordBatch],
    rule: PassageRule,
    n_buckets: int,
    hot_seeds: np.ndarray,
    shard: int,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's seed blocks. Hot seeds are spread over negative buckets to avoid skew."""
    records, buckets = [], []
    for doc, position, seeds in _extract_minimizers(batches, rule):
        bucket = _hash_bucket(seeds >> 32, n_buckets)
        is_hot = np.isin(seeds, hot_seeds)
        bucket[is_hot] = -1 - _hash_bucket(doc[is_hot], n_buckets)
        selected = np.flatnonzero(bucket % n_shards == shard)
        doc = doc[selected]
        position = position[selected]
        seeds = seeds[selected]
        bucket = bucket[selected]
        records.append(
            np.rec.fromarrays([doc, position, seeds.astype(np.uint32)], _SEED)
        )
        buckets.append(bucket)
        if sum(map(len, buckets)) >= _SEEDS_PER_DELIVERY:
            yield _serialize_blocks(np.concatenate(records), np.concatenate(buckets))
            records, buckets = [], []
    if records:
        yield _serialize_blocks(np.concatenate(records), np.concatenate(buckets))


def _filter_shared_seeds(parcels: pa.Table, n_buckets: int) -> pa.Table:
    """Keep a bucket's seeds that occur in multiple documents and re-bucket them by document."""
    doc, position, seeds = _deserialize_blocks(parcels, _SEED)
    if parcels["bucket"][0].as_py() < 0:
        min_doc = np.full(len(doc), _UNKNOWN_HOLDER)
        doc_set_hash = seeds >> 16
    else:
        order = np.argsort(seeds)
        is_new_seed = _is_group_start(seeds[order])
        docs = doc[order]
        group_starts = np.flatnonzero(is_new_seed)
        group = np.empty_like(order)
        group[order] = np.cumsum(is_new_seed) - 1
        group_min = np.minimum.reduceat(docs, group_starts)
        selected = np.flatnonzero(
            (group_min < np.maximum.reduceat(docs, group_starts))[group]
        )
        doc = doc[selected]
        position = position[selected]
        min_doc = group_min[group[selected]]
        doc_set_hash = np.add.reduceat(mix64(docs.view(np.uint64)), group_starts)[
            group[selected]
        ]
    shared = np.rec.fromarrays(
        [doc, position, min_doc, doc_set_hash.astype(np.int16)], _SHARED
    )
    return pa.table(_serialize_blocks(shared, _hash_bucket(doc, n_buckets)))


def _merge_seeds_into_segments(parcels: pa.Table) -> pa.Table:
    """Merge a bucket's adjacent seeds into segments, returning one row per document."""
    columns = _deserialize_blocks(parcels, _SHARED)
    order = np.lexsort(columns[1::-1])
    doc, position, min_doc, doc_set_hash = (column[order] for column in columns)
    starts = np.flatnonzero(
        _is_group_start(doc, min_doc, doc_set_hash) | (np.diff(position, prepend=0) > 1)
    )
    fields = (
        position[starts],
        np.maximum.reduceat(position, starts),
        min_doc[starts],
        doc_set_hash[starts],
    )
    offsets = np.flatnonzero(_is_group_start(doc[starts]))
    lists = [
        pa.ListArray.from_arrays(np.append(offsets, len(starts)), field)
        for field in fields
    ]
    return pa.table([doc[starts[offsets]], *lists], ["doc_id", *_FIELDS])


def _serialize_blocks(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one compressed block per bucket.

    To improve compression, ``doc_id`` is delta-encoded and bytes of equal significance are stored
    together (byte stream split).
    """
    order = np.sort(buckets << 32 | np.arange(len(buckets))) & (2**32 - 1)
    group_starts = np.flatnonzero(_is_group_start(buckets[order]))
    record_bytes = (
        np.frombuffer(records, np.uint8)
        .reshape(-1, records.itemsize)
        .take(order, axis=0)
    )
    doc = record_bytes.view(records.dtype).ravel()["doc_id"]
    deltas = np.diff(doc, prepend=0)
    deltas[group_starts] = doc[group_starts]
    doc[:] = deltas
    blocks = np.split(record_bytes, group_starts)[1:]
    data = [pa.compress(block.T.tobytes(), "zstd", asbytes=True) for block in blocks]
    columns = [buckets[order[group_starts]], np.diff(group_starts, append=len(order))]
    return pa.record_batch(
        [*columns, pa.array(data, pa.binary())], ["bucket", "size", "data"]
    )


def _deserialize_blocks(parcels: pa.Table, dtype: np.dtype) -> list[np.ndarray]:
    blocks = [
        np.frombuffer(pa.decompress(data, size * dtype.itemsize, "zstd"), "u1").reshape(
            -1, size
        )
        for size, data in zip(parcels["size"].to_pylist(), parcels["data"].to_pylist())
    ]
    records = np.ascontiguousarray(np.hstack(blocks).T).view(dtype).ravel()
    for deltas in np.split(
        records["doc_id"], sizes_to_offsets(parcels["size"].to_numpy())[1:-1]
    ):
        deltas[:] = deltas.cumsum()
    return [records[name].copy() for name in dtype.names]


def _hash_bucket(values: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(values.view(np.uint64)) % np.uint64(n_buckets)).view(np.int64)


def _is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def _sliding_reduce(combine: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """Reduce each sliding window of ``size`` values. ``combine`` must be idempotent."""
    if size == 1:
        return values
    half = size // 2
    halves = _sliding_reduce(combine, values, size - half)
    return combine(halves[:-half], halves[half:])
