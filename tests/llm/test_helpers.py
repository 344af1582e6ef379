import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm.arrays import ngram_hashes, chunk_slices, split_words
from tests.llm.corpus import words_of


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab\x00é\U0001f600 \n\x0b\xa0", max_size=40), max_size=6
    )
)
def test_split_words_matches_regex_and_hashes_by_content(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])

    all_words = []
    for row_index, text in enumerate(texts):
        word_slice = words.of_text(row_index)
        row_indices = np.full(word_slice.stop - word_slice.start, row_index)
        starts = words.code_points_before(row_indices, words.starts[word_slice])
        ends = words.code_points_before(row_indices, words.ends[word_slice])
        assert [text[start:end] for start, end in zip(starts, ends)] == words_of(text)
        all_words += words_of(text)
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


def test_ngram_hashes_are_equal_iff_ngrams_are_equal():
    values = random.Random(0).choices([11, 2**63 + 5], k=3_000)
    for size in (1, 2, 3, 5, 8, 50):
        ngrams = [
            tuple(values[start : start + size])
            for start in range(len(values) - size + 1)
        ]
        hashes = ngram_hashes(np.array(values, np.uint64), size)

        assert len(hashes) == len(ngrams)
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))
        assert len(ngram_hashes(np.array(values[: size - 1], np.uint64), size)) == 0


def test_chunks_respect_size_limit_unless_single_item_exceeds_it():
    assert list(chunk_slices(np.array([4, 6, 1, 25, 3]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 5),
    ]
