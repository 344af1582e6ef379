"""Match text stretches to candidate sources with a block nested-loop join, avoiding a row per pair.

Both sides are stored once in blocks of bounded size, and tasks read one pair of blocks at a time.
Comparisons still scale with the product of the input sizes, but storage and shuffle with their sum.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import chunk_slices, concat_ranges, split_words
from clicktide.llm.chaining import PassageRule
from clicktide.llm.seeds import extract_source_keys
from clicktide.storage.workspace import materialize

_BLOCK_BYTES = 2**21
_KEY_BYTES, _SEGMENT_BYTES = 8, 18
_CELLS_AT_ONCE = 2**17


def cross_join_blocks(copies: DataFrame, sources: DataFrame) -> DataFrame:
    """Group ``copies`` and ``sources`` into blocks and return one row per pair of blocks.

    Both inputs have ``stretch``, ``text`` and ``offset`` columns. Sources also have ``name`` and
    the columns of :func:`clicktide.llm.seeds.find_source_stretches`. Copies have the ``keys`` to
    look up, and list the sources to skip in ``met_docs`` and ``met_names``.
    """
    parallelism = copies.sparkSession.sparkContext.defaultParallelism
    extra_bytes = _KEY_BYTES * F.col("n_keys") + _SEGMENT_BYTES * F.size("first")
    source_blocks = (
        _blocks(sources, extra_bytes, parallelism)
        .toDF("sources")
        .hint("shuffle_replicate_nl")
    )
    return (
        _blocks(copies, _KEY_BYTES * F.size("keys"), 2)
        .toDF("copies")
        .crossJoin(source_blocks)
    )


def find_candidate_sources(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield batches that pair one copy with earlier sources sharing a key and enough words."""
    for batch in batches:
        for copies, sources in zip(batch["copies"], batch["sources"]):
            yield from _generate_candidate_pairs(copies.values, sources.values, rule)


class _InvertedIndex:
    """Maps values to the rows that contain them, built from flattened values and row sizes."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self._values, ranks = np.unique(values, return_inverse=True)
        self._n_rows = len(sizes)
        cells = np.sort(
            ranks * self._n_rows + np.repeat(np.arange(self._n_rows), sizes)
        )
        self._cells = cells[np.diff(cells, prepend=-1) > 0]

    def of_any(self, values: np.ndarray) -> np.ndarray:
        """Return the indices of rows that contain at least one of the values."""
        ranks, is_indexed = _search_sorted(self._values, values)
        starts, stops = self._cells.searchsorted(
            (ranks[is_indexed] + [[0], [1]]) * self._n_rows
        )
        return np.flatnonzero(
            np.bincount(
                self._cells[concat_ranges(starts, stops - starts)] % self._n_rows
            )
        )

    def matrix(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return a boolean matrix indicating whether each row contains each value."""
        distinct, columns = np.unique(values, return_inverse=True)
        ranks, is_indexed = _search_sorted(self._values, distinct)
        _, is_present = _search_sorted(
            self._cells, ranks * self._n_rows + rows[:, None]
        )
        return (is_present & is_indexed)[:, columns]


def _search_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(sorted_values.searchsorted(values), len(sorted_values) - 1)
    return indices, sorted_values[indices] == values


def _blocks(df: DataFrame, extra_bytes: Column, min_blocks: int) -> DataFrame:
    df = materialize(df)
    total_bytes = df.select(F.sum(F.octet_length("text") + extra_bytes)).first()[0] or 0
    n_blocks = max(total_bytes // _BLOCK_BYTES + 1, min_blocks)
    bucketed = df.withColumn(
        "block", F.pmod(F.xxhash64("stretch"), n_blocks).cast("int")
    )
    members = F.collect_list(F.struct(*df.columns)).alias("members")
    blocks = bucketed.repartitionById(n_blocks, "block").groupBy("block").agg(members)
    return materialize(blocks.select("members"))


def _generate_candidate_pairs(
    copies: pa.StructArray, sources: pa.StructArray, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    lookup_keys = np.unique(copies.field("keys").flatten().to_numpy())
    source_batch = pa.RecordBatch.from_struct_array(sources)
    keys, sizes = extract_source_keys(
        source_batch,
        rule,
        lambda source_keys, _: np.flatnonzero(
            _search_sorted(lookup_keys, source_keys)[1]
        ),
    )
    if not len(keys):
        return
    copy_words = split_words(copies.field("text"))
    source_words = split_words(sources.field("text"))
    key_index = _InvertedIndex(keys, sizes)
    source_names = sources.field("name").to_numpy()
    word_index = _InvertedIndex(source_words.hashes, np.diff(source_words.bounds))
    source_doc_ids = sources.field("stretch").field("doc_id").to_numpy()
    for row, copy in enumerate(copies):
        candidates = key_index.of_any(copy["keys"].values.to_numpy())
        candidates = candidates[
            source_doc_ids[candidates] < copy["stretch"]["doc_id"].as_py()
        ]
        candidates = _filter_by_word_overlap(
            copy_words.hashes[copy_words.of_text(row)], candidates, word_index, rule
        )
        for ids, excluded in (
            (source_doc_ids, copy["met_docs"]),
            (source_names, copy["met_names"]),
        ):
            if len(candidates) and excluded.is_valid:
                candidates = candidates[
                    ~np.isin(ids[candidates], excluded.values.to_numpy())
                ]
        copy_row = copies[row : row + 1]
        for chunk in chunk_slices(
            np.full(len(candidates), copy_row.nbytes), _BLOCK_BYTES
        ):
            yield _build_pair_batch(copy_row, sources.take(candidates[chunk]))


def _filter_by_word_overlap(
    text: np.ndarray, sources: np.ndarray, word_index: _InvertedIndex, rule: PassageRule
) -> np.ndarray:
    """Keep sources containing ``min_identity`` of the words in a span of at least ``min_words``."""
    keep_mask = np.zeros(len(sources), bool)
    for chunk in chunk_slices(np.full(len(sources), len(text)), _CELLS_AT_ONCE):
        prefix_scores = np.zeros((chunk.stop - chunk.start, len(text) + 1))
        prefix_scores[:, 1:] = word_index.matrix(sources[chunk], text).cumsum(axis=1)
        prefix_scores -= rule.min_identity * np.arange(len(text) + 1)
        running_min = np.minimum.accumulate(prefix_scores[:, : -rule.min_words], axis=1)
        keep_mask[chunk] = (
            prefix_scores[:, rule.min_words :] >= running_min - 1e-6
        ).any(axis=1)
    return sources[keep_mask]


def _build_pair_batch(copy: pa.StructArray, sources: pa.StructArray) -> pa.RecordBatch:
    copies = copy.take(np.zeros(len(sources), np.int64))
    return pa.record_batch(
        {
            "doc_id": copies.field("stretch").field("doc_id"),
            "source_doc_id": sources.field("stretch").field("doc_id"),
            "text": copies.field("text"),
            "source_text": sources.field("text"),
            "offset": copies.field("offset"),
            "word_offset": copies.field("stretch").field("start"),
            "source_word_offset": sources.field("stretch").field("start"),
        }
    )
