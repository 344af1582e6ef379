"""Cluster near-duplicates using MinHash LSH, odd sketch filtering and exact Jaccard verification.

Only connected components are needed, so no step enumerates all pairs in a cluster:

1. Documents with identical shingle sets are mapped to the smallest id among them, and only that
   document takes part in later steps.
2. Each remaining document is compared with one hub: the id that is most often the smallest in its
   buckets. This connects a large cluster of near-duplicates with one comparison per member.
3. Buckets that still span multiple components are resolved exhaustively. Members outside the
   largest component are compared with all members, in tiles of bounded size.

Each tile is filtered by sketch first. Texts are fetched only for documents with a candidate match
in the tile, and the tile returns a spanning forest of its verified edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm import odd_sketch
from clicktide.llm.arrays import (
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    split_batches,
)
from clicktide.llm.frames import select_texts_by_id
from clicktide.llm.memory import releasing_memory
from clicktide.llm.odd_sketch import Similarity
from clicktide.operators.components import contract_to_stars
from clicktide.operators.joins import lookup_join, split_by_keys, with_group_totals
from clicktide.storage.workspace import materialize

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
)
# A document's weight is its shingle count, with this minimum, to bound tiles in rows and in bytes.
_MIN_WEIGHT = 2048
_TILE_KEY = ["group", "left_block", "right_block"]
_MEMBERSHIP_COLUMNS = [*_TILE_KEY, "doc_id", "is_left", "label"]
_PAIRS_PER_BATCH = 2**14


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_side: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component. A null or blank text has no
    shingles and matches nothing. A row with a null id also matches nothing; it is kept and has a
    null component. Rows that share an id are treated as copies of one document and get the same
    result. A tile has about ``tile_side`` documents per side, fewer if they are long; the value
    does not affect the result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(
        docs.mapInArrow(
            lambda batches: _compute_sketches(batches, similarity), _SKETCH_SCHEMA
        )
    )
    eligible = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))

    exact_duplicates = materialize(
        _with_min_doc_id(eligible.select("doc_id", "digest"), "digest")
        .where(F.col("doc_id") != F.col("smallest"))
        .select("doc_id", "smallest")
        .distinct()
    )
    banded = eligible.join(exact_duplicates, "doc_id", "left_anti").select(
        "doc_id", F.posexplode("bands").alias("band", "bucket")
    )
    members = materialize(_with_min_doc_id(banded, "bucket"))

    def find_components(sides: DataFrame) -> DataFrame:
        tiles = _filter_tiles_by_sketch(
            _build_tiles(sides, eligible, tile_side), similarity
        )
        return contract_to_stars(_verify_candidates(tiles, docs, similarity))

    hub_labels = find_components(_build_hub_join_sides(members))
    members = _relabel(members.withColumn("label", F.col("doc_id")), hub_labels)
    cross_hub_labels = find_components(
        _build_unresolved_join_sides(materialize(members))
    )

    labelled = sketches.select("doc_id", "n_shingles", F.col("doc_id").alias("label"))
    for label_mapping in (exact_duplicates, hub_labels, cross_hub_labels):
        labelled = _relabel(labelled, label_mapping)
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.col("label").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("label")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each group of near-duplicates."""
    groups = find_near_duplicate_groups(docs, similarity)
    _, deduplicated = split_by_keys(
        docs, materialize(groups.where("NOT kept").select("doc_id"))
    )
    return deduplicated


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(releasing_memory(batches), "text"):
        sets = odd_sketch.compute_shingle_sets(batch["text"], similarity.shingle_words)
        signatures = odd_sketch.minhash(sets, similarity.samples)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "bands": list(odd_sketch.compute_band_keys(signatures, similarity)),
                "sketch": list(
                    odd_sketch.compute_odd_sketches(signatures, similarity.sketch_bits)
                ),
            }
        )


def _with_min_doc_id(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is shared by multiple documents, adding their min id as ``smallest``."""
    id_bounds = [F.min("doc_id").alias("smallest"), F.max("doc_id").alias("greatest")]
    is_shared = F.col("smallest") < F.col("greatest")
    return with_group_totals(df, [key], id_bounds, "doc_id", having=is_shared).drop(
        "greatest"
    )


def _relabel(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Update ``label`` from a two-column (old, new) mapping, leaving unmapped labels unchanged."""
    return (
        lookup_join(
            df, label_mapping.toDF("label", "new_label"), "label", "doc_id", how="left"
        )
        .withColumn("label", F.coalesce("new_label", "label"))
        .drop("new_label")
    )


def _build_hub_join_sides(members: DataFrame) -> DataFrame:
    """Group each document (right side) with its most frequent bucket hub (left side)."""
    hub_assignments = materialize(
        members.where(F.col("doc_id") != F.col("smallest"))
        .groupBy("doc_id", "smallest")
        .count()
        .groupBy("doc_id")
        .agg(F.min_by("smallest", F.struct(-F.col("count"), "smallest")).alias("group"))
    )
    hubs = hub_assignments.select(F.col("group").alias("doc_id"), "group").distinct()
    return hub_assignments.union(hubs).withColumns(
        {
            "is_left": F.col("doc_id") == F.col("group"),
            "label": F.col("doc_id"),
            "band": F.lit(0),
        }
    )


def _build_unresolved_join_sides(members: DataFrame) -> DataFrame:
    """Build join sides for buckets with more than one label.

    All members go on the right. Those without the most common label also go on the left.
    """
    counts = members.groupBy("bucket", "label").count()
    majority = F.max_by("label", F.struct("count", "label")).alias("majority")
    majorities = (
        counts.groupBy("bucket").agg(majority, F.count("*").alias("n")).where("n > 1")
    )
    is_minority = F.col("label") != F.col("majority")
    return lookup_join(
        members, materialize(majorities), "bucket", spread_by="doc_id"
    ).select(
        "doc_id",
        F.col("bucket").alias("group"),
        F.explode(F.array_distinct(F.array(F.lit(False), is_minority))).alias(
            "is_left"
        ),
        "label",
        "band",
    )


def _build_tiles(sides: DataFrame, sketches: DataFrame, tile_side: int) -> DataFrame:
    """Split both sides of each group into blocks and build one tile per left/right block pair."""
    with_sizes = materialize(
        sides.join(sketches.select("doc_id", "n_shingles"), "doc_id")
    )
    weight = F.least(
        F.greatest("n_shingles", F.lit(_MIN_WEIGHT)), F.lit(tile_side * _MIN_WEIGHT)
    )
    side_filters = {"left": F.col("is_left"), "right": ~F.col("is_left")}
    block_counts = [
        F.ceil(F.sum(F.when(on_side, weight)) / (tile_side * _MIN_WEIGHT)).alias(
            f"{side}_blocks"
        )
        for side, on_side in side_filters.items()
    ]
    tiles = with_group_totals(with_sizes, ["group"], block_counts, spread_by="doc_id")
    tiles = tiles.join(sketches.select("doc_id", "bands", "sketch"), "doc_id")
    for side, on_side in side_filters.items():
        block = F.array(F.pmod(F.xxhash64("group", "doc_id"), F.col(f"{side}_blocks")))
        all_blocks = F.sequence(F.lit(0).cast("long"), F.col(f"{side}_blocks") - 1)
        tiles = tiles.withColumn(
            f"{side}_block", F.explode(F.when(on_side, block).otherwise(all_blocks))
        )
    return tiles.select(*_MEMBERSHIP_COLUMNS, "band", "bands", "sketch")


def _filter_tiles_by_sketch(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep rows whose odd sketch is close to that of an opposite-side row with another label."""

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lefts, rights = batch.columns
            pair_counts = (
                lefts.value_lengths().to_numpy() * rights.value_lengths().to_numpy()
            )
            for chunk in chunk_slices(pair_counts, _PAIRS_PER_BATCH):
                for candidates in _find_candidates(
                    lefts[chunk], rights[chunk], similarity
                ):
                    yield pa.RecordBatch.from_struct_array(candidates).select(
                        _MEMBERSHIP_COLUMNS
                    )

    row = F.struct(*tiles.columns)
    is_left = F.col("is_left")
    sides = [F.collect_list(F.when(on_side, row)) for on_side in (is_left, ~is_left)]
    grouped = (
        tiles.groupBy(*_TILE_KEY).agg(*sides).drop(*_TILE_KEY).toDF("lefts", "rights")
    )
    grouped = grouped.where("size(lefts) > 0 AND size(rights) > 0")
    schema = tiles.select(*_MEMBERSHIP_COLUMNS).schema
    return materialize(
        grouped.mapInArrow(lambda batches: releasing_memory(prefilter(batches)), schema)
    )


def _find_candidates(
    lefts: pa.ListArray, rights: pa.ListArray, similarity: Similarity
) -> tuple[pa.StructArray, pa.StructArray]:
    """Return the left and right rows of candidate pairs in a batch of tiles.

    Pairs that share an earlier band are skipped, because that band handles them.
    """
    left, right = lefts.flatten(), rights.flatten()
    n_left = lefts.value_lengths().to_numpy()
    n_right = rights.value_lengths().to_numpy()
    n_pairs = np.repeat(n_right, n_left)
    left_idx = np.repeat(np.arange(len(left)), n_pairs)
    pairs = np.stack(
        [
            left_idx,
            concat_ranges(np.repeat(sizes_to_offsets(n_right)[:-1], n_left), n_pairs),
        ]
    )

    def gather_pairs(field: str) -> list[np.ndarray]:
        return [
            _to_numpy(side.field(field))[idx] for side, idx in zip((left, right), pairs)
        ]

    pairs = pairs[:, np.not_equal(*gather_pairs("label"))]
    estimates = odd_sketch.estimate_similarities(
        *gather_pairs("sketch"), similarity.samples
    )
    pairs = pairs[:, estimates >= similarity.lowest_estimate]
    pairs = pairs[
        :, np.equal(*gather_pairs("bands")).argmax(axis=1) >= gather_pairs("band")[0]
    ]
    return left.take(np.unique(pairs[0])), right.take(np.unique(pairs[1]))


def _verify_candidates(
    tiles: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify candidates by the exact Jaccard similarity of their shingle sets.

    Return a spanning forest of each tile's matches as edges from a ``high`` to a ``low`` label.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        is_left = tile["is_left"].to_numpy()
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(~is_left)
        sets = odd_sketch.compute_shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        sizes = np.array([len(shingles) for shingles in sets])
        overlap = odd_sketch.intersection_sizes(
            [sets[i] for i in left], [sets[i] for i in right]
        )
        union = sizes[left, None] + sizes[right] - overlap
        src, dst = np.nonzero(
            (100 * overlap >= similarity.percent * union) & (overlap > 0)
        )
        labels, nodes = np.unique(tile["label"].to_numpy(), return_inverse=True)
        roots = labels[
            _connected_components(len(labels), nodes[left[src]], nodes[right[dst]])
        ]
        return pa.table(
            {"high": labels[labels != roots], "low": roots[labels != roots]}
        )

    with_texts = tiles.join(select_texts_by_id(docs, tiles.select("doc_id")), "doc_id")
    return with_texts.groupBy(*_TILE_KEY).applyInArrow(
        verify_tile, "high long, low long"
    )


def _to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a vector, or a column of equal-length lists to a matrix."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy()


def _connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node to the smallest in its component, using union-find with pointer jumping."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
