import random
from collections import Counter

import pytest

import corpus_pipeline
from clicktide.operators import joins
from clicktide.storage.workspace import materialize
from tests.llm.corpus import documents, generate_words, with_conflicting_columns
from tests.support import rows

EXTRA_COLUMNS = "lang string, source string"


@pytest.mark.parametrize("tables_are_small", [True, False])
def test_each_stage_processes_previous_stage_output(
    spark, monkeypatch, tables_are_small
):
    if not tables_are_small:
        monkeypatch.setattr(joins, "fits_broadcast", lambda _: False)
    rng = random.Random(0)
    alphabets = {"aa": "abcdefg", "bb": "stuvwxyz"}
    languages = ["aa", "bb"] * 30
    clean_rows = [
        (n, " ".join(generate_words(rng, 80, alphabets[lang])), lang, "pqr"[n % 3])
        for n, lang in enumerate(languages)
    ]
    clean_rows += [
        (60, " ".join(generate_words(rng, 20_000, alphabets["aa"])), None, None)
    ]
    non_alpha_rows = [
        (70, None, "aa", "p"),
        (71, "", None, "p"),
        (72, "1 2 3", "bb", None),
    ]
    duplicates = [clean_rows[0], (80, clean_rows[1][1].replace(" ", "", 1), "bb", "p")]
    near_duplicate = (90, clean_rows[2][1] + " abc", "aa", "q")
    docs = documents(
        spark,
        [*clean_rows, *non_alpha_rows, *duplicates, near_duplicate],
        EXTRA_COLUMNS,
    )

    outputs = [with_conflicting_columns(docs)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))
    raw_df, lang_filtered_df, exact_deduped_df, near_deduped_df, mixed_df, chunks_df = (
        outputs
    )

    def collect_doc_ids(df) -> list[int]:
        return [doc_id for (doc_id,) in rows(df, "doc_id")]

    assert all(output.columns == raw_df.columns for output in outputs[:-1])
    assert collect_doc_ids(lang_filtered_df) == [0, *range(61), 80, 90]
    assert collect_doc_ids(exact_deduped_df) == [*range(61), 90]
    assert rows(near_deduped_df, *docs.columns) == clean_rows
    assert set(Counter(collect_doc_ids(mixed_df)).values()) == {1, 2}
    assert collect_doc_ids(chunks_df.where("start = 0")) == collect_doc_ids(mixed_df)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, [], EXTRA_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
