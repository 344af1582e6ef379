import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from clicktide.llm import chaining, crowds, seeds
from clicktide.llm import passages as search
from clicktide.llm.arrays import mix64
from clicktide.llm.chaining import Match, Passage, PassageRule, find_shared_passages
from clicktide.llm.key_filter import KeyBloomFilter
from clicktide.llm.passages import remove_passages, find_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows

RULE = PassageRule()


def hashed(numbers) -> np.ndarray:
    return mix64(np.array(list(numbers), np.uint64) + np.uint64(1))


def replaced(words: list[str], positions, replacement: str = "changed") -> list[str]:
    return [replacement if pos in positions else word for pos, word in enumerate(words)]


def find_passage_rows(spark, texts: list[list[str]]) -> list[tuple]:
    passages_df = find_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    return rows(
        passages_df, "doc_id", "source_doc_id", "start_word", "end_word", "n_edits"
    )


def test_best_chain_score_matches_brute_force():
    def transition_score(previous: Match, current: Match) -> float:
        gap = current.start - previous.end + current.source_start - previous.source_end
        return current.end - current.start - RULE.gap_cost * gap

    rng = random.Random(0)
    max_overlap = RULE.anchor_words - 1
    for _ in range(60):
        match_specs = [
            (rng.randrange(200), rng.randint(-15, 15), rng.randint(4, 20))
            for _ in range(25)
        ]
        matches = sorted(
            {
                Match(x, x + n, x + shift + 15, x + shift + 15 + n)
                for x, shift, n in match_specs
            }
        )
        best_scores = {}
        for match in matches:
            candidate_scores = [
                score + transition_score(predecessor, match)
                for predecessor, score in best_scores.items()
                if predecessor.end - max_overlap <= match.start
                and predecessor.source_end - max_overlap <= match.source_start
            ]
            best_scores[match] = max([match.end - match.start, *candidate_scores])

        chains = list(chaining.chain_matches(matches, RULE))
        score = (
            chains[0][0].end
            - chains[0][0].start
            + sum(transition_score(*pair) for pair in pairwise(chains[0]))
        )
        assert score == max(best_scores.values())
        assert sorted(match for chain in chains for match in chain) == matches


def test_aligns_substitutions_insertions_and_deletions():
    copy = [*range(20), 900, *range(21, 40), 901, 902, *range(40, 60), *range(63, 100)]

    actual = find_shared_passages(
        hashed([800, 801, *copy, 802]), hashed(range(100)), RULE
    )
    assert actual == [Passage(2, 2 + len(copy), 0, 100, 6)]


def test_long_gap_or_reordering_splits_passage():
    source = hashed(range(200))
    gapped = hashed([*range(100), *range(500, 525), *range(100, 200)])
    swapped = hashed([*range(100, 200), *range(100)])

    assert [p[:2] for p in find_shared_passages(gapped, source, RULE)] == [
        (0, 100),
        (125, 225),
    ]
    assert [p[2:4] for p in find_shared_passages(swapped, source, RULE)] == [
        (100, 200),
        (0, 100),
    ]


def test_single_repeated_word_avoids_quadratic_search():
    word_hashes = hashed([7] * 200_000)

    assert find_shared_passages(word_hashes, word_hashes, RULE) == [
        Passage(0, 200_000, 0, 200_000, 0)
    ]


@pytest.mark.parametrize("times", [8, 9, 40])
def test_finds_edited_copy_when_source_repeats_passage(times):
    copy = hashed([*range(45), 900, *range(46, 90)])

    assert find_shared_passages(copy, hashed([*range(90)] * times), RULE) == [
        Passage(0, 90, 0, 90, 1)
    ]


def test_maximal_exact_matches_agree_with_brute_force_on_repetitive_texts():
    rng = random.Random(3)
    for _ in range(60):
        query, source = (
            rng.choices([0, 0, 0, 1], k=rng.randrange(70)) for _ in range(2)
        )
        expected = []
        for x, y in product(range(len(query)), range(len(source))):
            n = [*(a == b for a, b in zip(query[x:], source[y:])), False].index(False)
            if n >= RULE.anchor_words and not (
                x and y and query[x - 1] == source[y - 1]
            ):
                expected.append(Match(x, x + n, y, y + n))

        assert chaining.find_maximal_exact_matches(
            hashed(query), hashed(source), RULE
        ) == sorted(expected)


def test_passage_rule_rejects_invalid_settings():
    with pytest.raises(ValueError, match="whole window"):
        PassageRule(min_words=10, seed_words=8, seed_window=12)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(1)
    common, at_minimum, too_short, shadowed, fuzzy = (
        generate_words(rng, n) for n in (60, 50, 49, 64, 150)
    )
    edited = [word if n % 25 != 12 else "changed" for n, word in enumerate(fuzzy)]
    injected_passages = {
        **dict.fromkeys(range(100, 140), common),
        **{
            200: at_minimum,
            201: at_minimum,
            210: too_short,
            211: too_short,
            220: fuzzy,
            221: edited,
        },
        # Together, 230 and 231 contain every seed, but only 232 and 233 contain the full passage.
        **{230: shadowed[:45], 231: shadowed[19:], 232: shadowed, 233: shadowed},
        240: generate_words(rng, 60) * 3,
    }
    texts_by_id = dict(enumerate(EDGE_CASE_TEXTS * 2))
    for doc_id, passage in injected_passages.items():
        words = [
            *generate_words(rng, rng.randrange(30)),
            *passage,
            *generate_words(rng, rng.randrange(30)),
        ]
        texts_by_id[doc_id] = "".join(
            word + rng.choice([" ", "\n", "  "]) for word in words
        )
    texts_by_id[300] = " ".join([*generate_words(rng, 120_000), *common])
    return texts_by_id


@pytest.fixture(scope="module")
def docs(spark, texts):
    duplicates = [(None, texts[100]), (201, texts[201])]
    return with_conflicting_columns(documents(spark, [*texts.items(), *duplicates]))


@pytest.fixture(scope="module")
def passages(docs):
    return find_repeated_passages(docs).cache()


def test_reports_only_injected_copies_with_their_earliest_source(passages):
    repeated_word_doc_id = EDGE_CASE_TEXTS.index("same " * 70)

    assert rows(passages, "doc_id", "source_doc_id", "n_edits") == [
        (repeated_word_doc_id + len(EDGE_CASE_TEXTS), repeated_word_doc_id, 0),
        *[(doc_id, 100, 0) for doc_id in range(101, 140)],
        (201, 200, 0),
        (221, 220, 6),
        (233, 232, 0),
        (300, 100, 0),
    ]


def test_word_spans_match_code_point_offsets_and_edit_counts(passages, texts):
    for row in passages.collect():
        copy_words = words_of(texts[row.doc_id])[row.start_word : row.end_word]
        source_words = words_of(texts[row.source_doc_id])[
            row.source_start_word : row.source_end_word
        ]

        assert words_of(texts[row.doc_id][row.start : row.end]) == copy_words
        assert chaining.edit_distance(copy_words, source_words) == row.n_edits


def test_removal_leaves_no_fifty_word_sequence_shared_across_documents(
    docs, passages, texts
):
    cleaned_df = remove_passages(docs, passages)
    cleaned_texts = dict(rows(cleaned_df.dropna(subset="doc_id"), "doc_id", "text"))

    doc_id_by_ngram = {}
    for doc_id, text in cleaned_texts.items():
        words = words_of(text)
        for start in range(len(words) - 49):
            assert (
                doc_id_by_ngram.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                == doc_id
            )
    changed_ids = {
        doc_id for doc_id, text in texts.items() if cleaned_texts[doc_id] != text
    }
    assert changed_ids == {doc_id for (doc_id,) in rows(passages, "doc_id")}
    assert cleaned_df.columns == docs.columns


def test_empty_input_returns_no_passages(spark):
    assert rows(find_repeated_passages(documents(spark, []))) == []


def test_finds_copies_with_evenly_spaced_edits(spark):
    rng = random.Random(2)
    long_doc = generate_words(rng, 103)
    short_doc = generate_words(rng, 54)
    copies = [
        replaced(long_doc, range(7, 103, 8)),
        replaced(short_doc, range(4, 54, 5)),
    ]

    assert find_passage_rows(spark, [long_doc, short_doc, *copies]) == [
        (2, 0, 0, 103, 12),
        (3, 1, 0, 54, 10),
    ]


def test_finds_source_of_edited_copy_despite_earlier_fragments(spark):
    original = generate_words(random.Random(4), 64)
    texts = [original[:45], original[19:], original, replaced(original, [32])]

    assert find_passage_rows(spark, texts) == [(3, 2, 0, 64, 1)]


def test_offsets_are_relative_to_full_documents_despite_earlier_fragments(spark):
    rng = random.Random(8)
    original = generate_words(rng, 64)
    prefix = generate_words(rng, 70)
    copy = replaced(original, [32])
    texts = [
        original[:45],
        original[19:],
        [*generate_words(rng, 40), *original],
        [*prefix, *copy, "end"],
    ]
    (row,) = find_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts))))
    ).collect()

    assert " ".join(texts[3])[row.start : row.end] == " ".join(copy)
    assert (row.start_word, row.source_start_word, row.source_end_word) == (70, 40, 104)


def test_finds_source_among_many_documents_with_same_prefix_and_suffix(spark):
    rng = random.Random(5)
    prefix, middle, suffix = (generate_words(rng, 20) for _ in range(3))
    distractors = [[*prefix, *generate_words(rng, 20), *suffix] for _ in range(100)]
    original = [*prefix, *middle, *suffix]
    texts = [*distractors, original[5:50], original, replaced(original, [20, 30, 39])]

    assert find_passage_rows(spark, texts) == [(102, 101, 0, 60, 3)]


@pytest.mark.parametrize("crowded_count", [6, 10**6])
def test_word_coverage_matches_all_pairs_comparison(spark, monkeypatch, crowded_count):
    monkeypatch.setattr(seeds, "_TEXT_BYTES_PER_BUCKET", 10_000)
    monkeypatch.setattr(seeds, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(seeds, "_CROWDED_COUNT", crowded_count)
    rng = random.Random(6)
    texts = [rng.sample(range(10**6), 200) for _ in range(8)]
    for _ in range(200):
        copy = rng.choice(texts[:30])[rng.randrange(40) :][: rng.randint(30, 150)]
        for _ in range(int(len(copy) * rng.choice([0.05, 0.1, 0.2]))):
            pos = rng.randrange(len(copy))
            n_inserted = rng.choice([0, 1, 1, 2])
            copy[pos : pos + 1] = rng.sample(range(10**6), n_inserted)
        texts.append(copy)
    rng.shuffle(texts)

    expected = {
        (doc_id, word_index)
        for (_, source), (doc_id, text) in combinations(
            enumerate(map(hashed, texts)), 2
        )
        for passage in find_shared_passages(text, source, RULE)
        for word_index in range(passage.start, passage.end)
    }
    actual = find_passage_rows(spark, [list(map(str, text)) for text in texts])
    assert {
        (row[0], word_index) for row in actual for word_index in range(*row[2:4])
    } == expected
    assert len(expected) > 5_000


def test_fully_duplicated_document_can_be_a_source(spark):
    words = generate_words(random.Random(7), 100)
    actual = find_passage_rows(spark, [words[:60], words[40:], words, words[15:85]])

    assert actual == [(2, 0, 0, 60, 0), (2, 1, 40, 100, 0), (3, 2, 0, 70, 0)]


def test_shared_prefix_and_suffix_do_not_materialize_all_pairs(spark, monkeypatch):
    row_counts = []
    original_materialize = search.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(search, "materialize", materialize_spy)
    monkeypatch.setattr(search, "_KEYS_PER_PART", 1)
    monkeypatch.setattr(search, "_MOST_PARTS", 3)
    monkeypatch.setattr(crowds, "_BLOCK_BYTES", 20_000)
    rng = random.Random(9)
    prefix, middle, suffix = (generate_words(rng, n) for n in (22, 20, 22))
    distractors = [[*prefix, *generate_words(rng, 20), *suffix] for _ in range(300)]
    original = [*prefix, *middle, *suffix]
    texts = [*distractors, original, replaced(original, [*range(22, 42, 3), 41])]

    assert find_passage_rows(spark, texts) == [(301, 300, 0, 64, 8)]
    assert max(row_counts) < 20 * len(texts)


def test_near_duplicates_are_not_materialized_once_per_bracket(spark, monkeypatch):
    row_counts = []
    original_materialize = search.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(search, "materialize", materialize_spy)
    # The texts and their edits are synthetic.
    original = [f"word{i}" for i in range(64)]
    copies = [replaced(original, [4 + i % 56], f"edit{i}") for i in range(300)]
    # The last text shares brackets with the whole group, but shares a passage only with `source`.
    source = replaced(original, range(22, 32))
    texts = [original, *copies, source, replaced(source, range(32, 42), "other")]

    assert find_passage_rows(spark, texts) == [
        *[(doc_id, 0, 0, 64, 1) for doc_id in range(1, 301)],
        (301, 0, 0, 64, 10),
        (302, 301, 0, 64, 10),
    ]
    assert max(row_counts) < 10 * len(texts)


@pytest.mark.parametrize("n_docs", [16, 17, 200])
def test_source_brackets_keep_first_doc_per_bucket_only_for_large_groups(
    spark, monkeypatch, n_docs
):
    monkeypatch.setattr(seeds, "_SEGMENTS_PER_PORTION", 3)
    monkeypatch.setattr(seeds, "_HOLDERS_AT_ONCE", 40)
    text = " ".join(generate_words(random.Random(10), 60))
    docs = documents(spark, [(doc_id, text) for doc_id in range(n_docs)]).select(
        "doc_id", "text"
    )
    buckets = {}
    for doc_id, bucket in docs.select(
        "doc_id", seeds.doc_bucket("doc_id", 16)
    ).collect():
        buckets.setdefault(bucket if n_docs > 16 else doc_id, []).append(doc_id)

    brackets_df = seeds.build_source_brackets(
        seeds.find_shared_segments(docs, RULE).repartition(3), RULE
    )
    assert rows(brackets_df, "source_doc_id", "n_holders") == sorted(
        (min(doc_ids), len(doc_ids)) for doc_ids in buckets.values()
    )


def test_query_brackets_are_skipped_only_inside_covered_spans(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [(doc_id, text) for doc_id in range(6)]).select(
        "doc_id", "text"
    )
    spans = [(1, [[0, 60]]), (2, [[1, 60]]), (3, [[0, 59]]), (4, [[0, 30], [31, 60]])]
    covered_df = spark.createDataFrame(spans, "doc_id long, spans array<array<long>>")

    brackets_df = seeds.build_query_brackets(
        seeds.find_shared_segments(docs, RULE), RULE, covered_df
    )
    assert rows(brackets_df, "doc_id") == [(2,), (3,), (4,), (5,)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = hashed(range(40_000)).view(np.int64)
    query_doc_ids = np.arange(40_000) - 10_000
    entries = zip(keys[:20_000].tolist(), query_doc_ids.tolist())
    bloom_filter = KeyBloomFilter(
        spark.createDataFrame(list(entries), "key long, doc_id long")
    )

    matched_indices = bloom_filter.passing(keys, query_doc_ids - 1).tolist()
    assert matched_indices[:20_000] == list(range(20_000))
    assert len(matched_indices) < 20_010
    # A document cannot be a source for itself or for an earlier document.
    assert len(bloom_filter.passing(keys, query_doc_ids)) < 400


@pytest.mark.parametrize(("step", "is_possible"), [(5, True), (16, False)])
def test_sparse_seeds_produce_no_brackets(spark, step, is_possible):
    source = [f"word{i}" for i in range(100)]
    copy = replaced(
        source, [pos for pos in range(100) if pos % step >= RULE.seed_words]
    )
    docs = documents(spark, [(0, " ".join(source)), (1, " ".join(copy))])
    segments_df = seeds.find_shared_segments(docs.select("doc_id", "text"), RULE)

    assert bool(seeds.build_query_brackets(segments_df, RULE).count()) == is_possible
    assert bool(seeds.build_source_brackets(segments_df, RULE).count()) == is_possible
