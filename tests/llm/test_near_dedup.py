import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import odd_sketch
from clicktide.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from clicktide.llm.odd_sketch import Similarity
from clicktide.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows


def shingles_of(text: str | None) -> set[tuple]:
    words = words_of(ascii_lower(text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def reference_near_dedup(texts: dict[int, str | None], percent: int) -> list[tuple]:
    shingles = {doc_id: shingles_of(text) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in texts
    )


def generate_near_duplicate_texts() -> dict[int, str | None]:
    """Generate dense and near-threshold clusters, a long chain, exact duplicates and edge cases."""
    rng = random.Random(0)

    def mutate(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            generate_words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    dense, borderline, chain, boundary, long = (
        generate_words(rng, n) for n in (200, 120, 400, 104, 40_000)
    )
    word_lists = [mutate(dense, 1) for _ in range(60)] + [dense] * 20
    word_lists += [mutate(borderline, rng.randint(1, 2)) for _ in range(90)]
    word_lists += [chain[start : start + 100] for start in range(0, 300, 6)]
    # The two slices have Jaccard similarities of exactly 85% and 84% to the full boundary text.
    word_lists += [boundary, boundary[:89], boundary[16:], long, mutate(long, 100)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(dense).upper(),
        *map(" ".join, word_lists),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


@pytest.mark.parametrize(
    ("percent", "tile_side", "broadcast_bytes"), [(85, 16, 0), (80, 256, 10**6)]
)
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, percent, tile_side, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts = generate_near_duplicate_texts()
    groups = find_near_duplicate_groups(
        documents(spark, texts.items()), Similarity(percent), tile_side
    )

    assert rows(groups) == reference_near_dedup(texts, percent)


def test_handles_single_document_tiles_with_an_empty_side(spark):
    words = generate_words(random.Random(0), 106)
    texts = {start: " ".join(words[start : start + 100]) for start in range(6)}
    groups = find_near_duplicate_groups(documents(spark, texts.items()), tile_side=1)

    assert rows(groups) == reference_near_dedup(texts, 80)


def test_filters_repeated_rows_together_and_keeps_null_ids(spark):
    records = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "A b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id") == [(None,), (1,), (1,), (3,), (4,)]


@pytest.mark.parametrize("size", [20, 2_000])
def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter(size):
    similarity = Similarity(85)
    rng = np.random.default_rng(0)
    overlap = size * 85 // 100
    full_sets = list(rng.integers(0, 2**63, (1_000, size), dtype=np.uint64))
    signatures = [
        odd_sketch.minhash(sets, 512)
        for sets in (full_sets, [s[:overlap] for s in full_sets])
    ]

    left_keys, right_keys = (
        odd_sketch.compute_band_keys(sig, similarity) for sig in signatures
    )
    assert (left_keys == right_keys).any(axis=1).all()
    assert (left_keys == right_keys).mean() == pytest.approx(
        0.85**similarity.band_size, abs=0.01
    )
    sketches = [
        odd_sketch.compute_odd_sketches(sig, similarity.sketch_bits)
        for sig in signatures
    ]
    estimates = odd_sketch.estimate_similarities(sketches[0][:, None], sketches[1], 512)
    assert estimates.diagonal().mean() == pytest.approx(0.85, abs=0.003)
    assert estimates.diagonal().std() < 0.02
    assert ((estimates >= similarity.lowest_estimate) == np.eye(1_000)).all()


def test_intersection_sizes_are_exact():
    texts = list(generate_near_duplicate_texts().values())[:80]
    sets = odd_sketch.compute_shingle_sets(pa.array(texts), 5)
    reference = list(map(shingles_of, texts))

    actual = odd_sketch.intersection_sizes(sets[:50], sets[20:])
    assert actual.tolist() == [
        [len(a & b) for b in reference[20:]] for a in reference[:50]
    ]
