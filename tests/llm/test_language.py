import random

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import language
from clicktide.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from clicktide.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from clicktide.llm.queries import language_predictions, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_invalid_utf8_document,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows

# Three synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefg", "bb": "defghijé", "cc": "αβγδεa"}


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    return " ".join(generate_words(random.Random(seed), n_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    labels = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 6
    records = [
        (n, generate_text(lang, 30, n + 1), lang) for n, lang in enumerate(labels)
    ]
    records += [
        records[0],
        (None, generate_text("aa", 9), "aa"),
        (-1, None, "zz"),
        (-2, "42", "zz"),
        (-3, "q", None),
    ]
    return train_language_model(
        with_conflicting_columns(documents(spark, records, "lang string")), 90
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    predictions_df = language_predictions(spark, sample_dir).join(
        read_table(spark, sample_dir), "doc_id"
    )
    held_out = (
        predictions_df.where("held_out").select("lang", "lang_pred", "score").toPandas()
    )

    accuracy = (held_out.lang == held_out.lang_pred).mean()
    assert len(held_out) > 200 and accuracy > 0.97
    assert held_out.score.mean() == pytest.approx(accuracy, abs=0.03)


def test_identifies_rare_language_and_scores_full_text(spark, model):
    texts = [
        *(generate_text(lang, 20).upper() for lang in ALPHABETS),
        generate_text("aa", 200) + generate_text("cc", 90_000),
    ]
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)

    assert model.languages == tuple(ALPHABETS)
    assert rows(predictions_df, "doc_id", "lang_pred") == list(
        enumerate([*ALPHABETS, "cc"])
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    predictions = rows(identify_languages(docs, model), "text", "lang_pred", "score")

    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for text, lang, score in predictions:
        assert (lang != "und") == (0 < score <= 1) == any(map(str.isalpha, text or ""))


def test_filter_drops_unknown_languages(spark, model):
    records = [
        (1, generate_text("bb", 20)),
        (2, None),
        (3, "1 2 3"),
        (4, "日本語のテキストです" * 9),
    ]
    docs = with_conflicting_columns(documents(spark, records))

    assert rows(filter_by_language_score(docs, model, min_score=0.7)) == rows(
        docs.where("doc_id = 1")
    )


def test_model_trained_without_labels_predicts_undetermined(spark, model):
    empty_df = documents(spark, [], "lang string")
    predictions_df = identify_languages(
        documents(spark, [(1, "text")]), train_language_model(empty_df)
    )

    assert rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert rows(identify_languages(empty_df, model)) == []


def test_ngram_counts_are_independent_of_adjacent_rows_and_block_size(monkeypatch):
    def get_ngram_counts(*texts: str | None) -> list[dict]:
        return [
            dict(zip(chunk.features[start:stop], chunk.counts[start:stop]))
            for chunk in language.count_ngrams(
                pa.array(texts), language.build_letter_table()
            )
            for start, stop in zip(chunk.bounds, chunk.bounds[1:])
        ]

    text = generate_text("bb", 400)
    (baseline,) = get_ngram_counts(text)
    assert sum(baseline.values()) == 3 * (len(text) + 4)
    assert get_ngram_counts("before", text, None, "after")[1] == baseline
    monkeypatch.setattr(language, "_BLOCK_CHARS", 100)
    assert get_ngram_counts(text) == [baseline]


def test_l1_penalty_zeroes_uninformative_weights():
    examples = [
        Example(np.array([n % 2, 2 + n // 2 % 50]), np.ones(2), n % 2)
        for n in range(200)
    ]

    sparse, dense = (Ftrl(l1=l1).fit(examples, 52, 2) for l1 in (1.0, 0.0))
    assert np.flatnonzero(sparse.any(axis=1)).tolist() == [0, 1]
    assert sparse[:2].argmax(axis=1).tolist() == [0, 1]
    assert dense.all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 3)) * 2
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)

    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.06)


def test_training_and_prediction_handle_invalid_utf8(spark):
    docs = make_invalid_utf8_document(spark)

    assert rows(identify_languages(docs, train_language_model(docs)), "lang_pred") == [
        ("aa",)
    ]
