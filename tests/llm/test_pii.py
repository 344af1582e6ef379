"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktide.llm.arrays import split_words
from clicktide.llm.crf import LinearChainCrf
from clicktide.llm.pii import (
    find_pii,
    redact_text,
    train_pii_tagger,
    encode_word_features,
)
from clicktide.llm.pii_examples import LABELLED_SCHEMA, generate_synthetic_examples
from clicktide.llm.pii_patterns import find_pattern_spans
from clicktide.llm.queries import personal_data, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_invalid_utf8_document,
    documents,
    with_conflicting_columns,
)
from tests.support import rows


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    weighted = [digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"a_@@..-+ (0é",
    "a@b.c",
    "1.2",
    ".255",
    ".0256",
    "4111 1111",
    "0000",
    "+49 30 123",
]


def reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert list(find_pattern_spans(text)) == reference_pii_spans(text)


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4])
    model = LinearChainCrf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    model.transitions[0, 2] = -np.inf
    tokens = rng.integers(0, 9, (lengths.sum(), 2))

    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for scores in np.split(model.emissions(tokens), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(scores)))
        path_edges = [list(pairwise([0, *path, 0])) for path in paths]
        weights = np.exp(
            [
                scores[range(len(path)), path].sum()
                + sum(model.transitions[edge] for edge in edges)
                for path, edges in zip(paths, path_edges)
            ]
        )
        weights /= weights.sum()
        best_labels += paths[weights.argmax()]
        marginals += list(np.tensordot(weights, np.eye(3)[np.array(paths)], 1))
        for weight, edges in zip(weights, path_edges):
            np.add.at(transition_counts, tuple(zip(*edges)), weight)

    assert model.decode(tokens, lengths).tolist() == best_labels
    actual_marginals, actual_transition_counts = model.expectations(tokens, lengths)
    assert actual_marginals == pytest.approx(np.array(marginals))
    assert actual_transition_counts == pytest.approx(transition_counts)


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(generate_synthetic_examples(spark))


def test_exact_span_precision_and_recall_on_held_out_examples(spark, tagger):
    results = find_pii(
        generate_synthetic_examples(spark, 600, seed=1), tagger
    ).collect()

    expected = {(row.text, *span) for row in results for span in row.spans}
    detected = {(row.text, *span[:3]) for row in results for span in row.pii}
    tagged = {
        (row.text, *span[:3]) for row in results for span in row.pii if span.tagged
    }
    assert len(detected & expected) > 0.95 * len(expected)
    assert len(tagged & expected) > 0.95 * len(tagged) > 0.5 * len(expected)


def test_redacts_pii_and_preserves_other_numbers(spark, tagger):
    expected = {
        "\U0001f600é write to ann.lee@mail.example.org!": "\U0001f600é write to [EMAIL]!",
        "or to ann [at] example [dot] org, please": "or to [EMAIL], please",
        "ring (555) 010-4477 or +44 20 7946 0000.": "ring [PHONE] or [PHONE].",
        "paid with 4111 1111 1111 1111 from 192.0.2.7": "paid with [CARD] from [IP]",
        "a typo in 4111111111111112 hides nothing": "a typo in [CARD] hides nothing",
        'set token = "00ff00aa11bb22cc33dd44ee55ff66aa77bb88cc" now': 'set token = "[SECRET]" now',
        "both 10.0.0.1@example.org at once": "both [EMAIL] at once",
        "word " * 100_000 + "a@example.org": "word " * 100_000 + "[EMAIL]",
    }
    non_pii_texts = [
        "On 2024-03-17 version 2.0 cost $1,299.00 (15% less).",
        "7" * 50_000,
        "a" * 50_000 + "@",
    ]
    expected |= {text: text for text in [*non_pii_texts, *EDGE_CASE_TEXTS]}
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in expected] * 2)
    )
    actual = rows(
        find_pii(docs, tagger).select("text", redact_text(F.col("text"), F.col("pii")))
    )

    assert len(actual) == 2 * len(expected)
    assert dict(actual) == expected


def test_learns_new_entity_type_from_few_examples(spark):
    examples = [(f"badge QX{n}00 room {n}", [("badge", 6, 11)]) for n in range(10)]
    tagger = train_pii_tagger(
        spark.createDataFrame([*examples, (None, None)], LABELLED_SCHEMA)
    )

    (row,) = find_pii(
        documents(spark, [(1, "lost badge QX471 near 12")]), tagger
    ).collect()
    assert [tuple(span) for span in row.pii] == [("badge", 11, 16, True)]


def test_learns_and_detects_alphabetic_entities(spark):
    emails = [
        f"{name} at example dot org" for name in ("jo", "ann", "kim", "robin", "sam")
    ]
    examples = [
        (
            f"{'please ' * n}{email} or else come by soon",
            [("email", 7 * n, 7 * n + len(email))],
        )
        for email, n in product(emails, range(6))
    ]
    tagger = train_pii_tagger(spark.createDataFrame(examples, LABELLED_SCHEMA))

    text = "café " * 500 + "jane at example dot com" + " word" * 500
    (row,) = find_pii(documents(spark, [(1, text)]), tagger).collect()
    assert [tuple(span) for span in row.pii] == [("email", 2500, 2523, True)]


def test_pruned_decoding_matches_full_decoding(spark, tagger):
    short_texts = (
        generate_synthetic_examples(spark, 600, seed=2).toArrow()["text"].to_pylist()
    )
    words = split_words(
        pa.array(
            [
                *short_texts,
                *EDGE_CASE_TEXTS,
                (" plain words" * 9 + " ").join(short_texts),
            ]
        )
    )

    tokens = encode_word_features(words, tagger.vocabulary)
    lengths = np.diff(np.unique(words.bounds))
    assert tagger.label(words).tolist() == tagger.chain.decode(tokens, lengths).tolist()


def test_empty_tables(spark, tagger):
    untrained_tagger = train_pii_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    (row,) = find_pii(
        documents(spark, [(1, "1 a@b.c 555-010-4477")]), untrained_tagger
    ).collect()

    assert [span.kind for span in row.pii] == ["email"]
    assert rows(find_pii(documents(spark, []), tagger)) == []


def test_query_reports_all_pattern_spans_and_ignores_plain_prose(spark, sample_dir):
    docs = read_table(spark, sample_dir)
    for row in personal_data(spark, sample_dir).join(docs, "doc_id").collect():
        spans = sorted(reference_pii_spans(row.text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]

        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            spans or re.search("[0-9]{16}|[0-9a-fA-F]{40}", row.text)
        )


def test_handles_invalid_utf8(spark, tagger):
    assert rows(find_pii(make_invalid_utf8_document(spark), tagger), "pii") == [([],)]
