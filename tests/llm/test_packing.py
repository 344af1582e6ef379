import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktide.llm.packing import (
    Piece,
    assemble_sequences,
    choose_fill_level,
    pack_documents,
    pack_lane,
)
from clicktide.llm.queries import tokenizer_path
from clicktide.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_invalid_utf8_document,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows

FRAGMENTS = [
    *"a Z7.,!'\n\t\xa0\x85\u2003é×日\U0001f600",
    "  ",
    " the",
    "'s",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_path())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]

    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  Words, here."
    (actual,) = Encoder(path).encode(pa.array([text]))

    assert (
        actual.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_chosen_fill_level_minimizes_sum_of_squares():
    rng = np.random.default_rng(0)
    for _ in range(300):
        counts, length = np.append(0, rng.integers(0, 4, 11)), int(rng.integers(1, 13))

        def compute_cost(level: int) -> int:
            new_counts = np.append(counts, 0)
            new_counts[level] -= 1
            new_counts[level + length] += 1
            return (new_counts[1:-1] ** 2).sum()

        candidates = [
            level for level in range(13 - length) if level == 0 or counts[level]
        ]
        assert choose_fill_level(counts, length) == min(
            reversed(candidates), key=compute_cost
        )


@pytest.mark.parametrize("n_documents", [3_000, 30_000])
def test_sequences_are_full_and_splits_scale_with_sqrt_of_document_count(n_documents):
    rng = random.Random(0)
    pieces = [
        Piece(n, 0, 0, 0, np.zeros(rng.randint(1, 64))) for n in range(n_documents)
    ]
    sequences = list(pack_lane(pieces, 64))

    assert {
        sum(len(piece.ids) for piece in sequence) for sequence in sequences[:-1]
    } == {64}
    # Only sequences open at the end need a split; sum-of-squares packing leaves about this many.
    assert sum(map(len, sequences)) - n_documents < (64 * n_documents) ** 0.5


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, n)) for n in [*range(120), 30_000]),
    ]
    return with_conflicting_columns(
        documents(spark, [*enumerate(texts), (20, texts[20]), (None, "no id")])
    )


@pytest.fixture(scope="module")
def pieces(docs):
    return pack_documents(
        docs, tokenizer_path(), 128, end_id=9, docs_per_lane=30
    ).cache()


def test_pieces_reconstruct_every_document(docs, pieces, tokenizer):
    reconstructed = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        ids = reconstructed[piece.doc_id, piece.copy, piece.doc_tokens]
        assert (piece.start, piece.length * 4) == (len(ids), len(piece.ids))
        ids += np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()

    expected = {}
    for doc_id, text in rows(docs, "doc_id", "text"):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        expected[doc_id, int((doc_id, 0, len(ids)) in expected), len(ids)] = ids
    assert reconstructed == expected


def test_sequences_are_contiguous_and_padded_only_at_lane_end(pieces):
    sequence_bytes = defaultdict(bytes)
    for piece in pieces.orderBy("offset").collect():
        assert (
            piece.offset * 4 == len(sequence_bytes[piece.sequence_id])
            and piece.length > 0
        )
        sequence_bytes[piece.sequence_id] += piece.ids

    assert max(map(len, sequence_bytes.values())) == 128 * 4
    assert sum(len(ids) < 128 * 4 for ids in sequence_bytes.values()) <= 5
    for sequence in assemble_sequences(pieces, 128, pad_id=7).collect():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 128 - sequence.n_tokens
        assert (
            sequence.ids == sequence_bytes[sequence.sequence_id] + b"\7\0\0\0" * padding
        )


def test_packing_is_independent_of_input_partitioning(docs, pieces):
    repacked_df = pack_documents(
        docs.repartition(7), tokenizer_path(), 128, end_id=9, docs_per_lane=30
    )

    assert rows(repacked_df) == rows(pieces)


def test_empty_input_returns_no_rows(spark):
    assert rows(pack_documents(documents(spark, []), tokenizer_path())) == []


def test_invalid_utf8_byte_is_packed_as_replacement_character(spark, tokenizer):
    ((ids,),) = rows(
        pack_documents(make_invalid_utf8_document(spark), tokenizer_path()), "ids"
    )

    assert (
        tokenizer.decode(np.frombuffer(ids, TOKEN_ID_DTYPE)[:-1].tolist())
        == "ab 1\ufffd"
    )
