import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from clicktide.llm.line_dedup import apply_keep_bitmaps, compute_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

LINES = [
    *["A footer that is everywhere"] * 8,
    "\x0b a FOOTER that is everywhere\r",
    "\xa0a footer that is everywhere",
    "nine \U0001f600 ab",
    "ten chars!",
    "Émile was here",
    "émile was here",
    "Émile WAS here",
    " " * 12,
    "",
    *[f"a rarer line, number {n}" for n in range(40)],
]


def reference_line_dedup(records: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    first_ids = {}
    for doc_id, text in sorted(
        (row for row in records if row[0] is not None), key=lambda row: row[0]
    ):
        for line in (text or "").split("\n"):
            first_ids.setdefault(normalize(line), doc_id)

    expected = Counter()
    for doc_id, text in records:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or doc_id in (None, first_ids.get(normalize(line)))
        ]
        expected[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return expected


def test_duplicate_lines_are_kept_only_in_first_document(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(LINES, k=n)) for n in [*range(140), 20_000]),
    ]
    rng.shuffle(texts)
    records = [*enumerate(texts, -3), (0, texts[3]), (90, texts[93]), (None, LINES[0])]
    docs = with_conflicting_columns(documents(spark, records))
    deduped_df = apply_keep_bitmaps(docs, compute_keep_bitmaps(docs))

    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter(
        rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped")
    ) == reference_line_dedup(records)


def test_bitmap_stores_only_blocks_with_dropped_lines(spark):
    later_text = "\n".join(
        LINES[0] if n in (130, 191) else f"own line {n:05}" for n in range(300)
    )
    bitmaps = compute_keep_bitmaps(documents(spark, [(1, LINES[0]), (2, later_text)]))

    assert "rangepartitioning(hash" in get_physical_plan(bitmaps)
    assert "hashpartitioning(hash" not in get_physical_plan(bitmaps)
    assert rows(bitmaps) == [
        (2, zlib.crc32(later_text.encode()), {2: 2**63 - 1 - 0b100})
    ]


def test_texts_sharing_an_id_use_separate_bitmaps(spark):
    footer = LINES[0]
    records = [
        (1, footer),
        (2, f"{footer}\nthe first draft"),
        (2, f"the final text\n{footer}"),
    ]
    docs = documents(spark, records).withColumn("checksum", F.lit("mine"))
    deduped_df = apply_keep_bitmaps(docs, compute_keep_bitmaps(docs)).where(
        "doc_id = 2"
    )

    assert rows(deduped_df, "text", "n_dropped") == [
        ("the final text", 1),
        ("the first draft", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])

    assert rows(apply_keep_bitmaps(docs, compute_keep_bitmaps(docs))) == []
