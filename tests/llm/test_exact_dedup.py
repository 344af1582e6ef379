import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from clicktide.llm.exact_dedup import (
    ExactDedup,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from clicktide.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows, table

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(records: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in records:
        digest = hashlib.sha256("".join(words_of(text)).encode()).hexdigest()
        groups[digest].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], digest)
        for digest, group in groups.items()
        for _, doc_id in group
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Add a file to a source path containing a space and ingest it with a new ``ExactDedup``."""
    source_dir = tmp_path / "new documents"
    source_dir.mkdir()

    def ingest(records: list[tuple], **options) -> ExactDedup:
        filename = f"part {len(list(source_dir.iterdir()))}.parquet"
        pq.write_table(
            table("doc_id bigint, text string", records),
            source_dir / filename,
            row_group_size=50,
        )
        dedup = ExactDedup(spark, str(source_dir), str(tmp_path / "dedup"), **options)
        dedup.catch_up()
        return dedup

    return ingest


def test_dedup_state_survives_restart_and_crash(spark, tmp_path, deliver):
    first_batch = [*enumerate(EDGE_CASE_TEXTS, 100), (7, "a bc"), (8, "ab c")]
    second_batch = [(3, "a  b\nc"), (4, "A bc"), *[(n, "one") for n in range(200, 400)]]
    deliver(first_batch)
    checkpoint = tmp_path / "dedup" / "checkpoints" / "verdicts"
    for filename in ("0", ".0.crc"):
        (checkpoint / "commits" / filename).unlink(missing_ok=True)
    dedup = deliver(second_batch)

    assert rows(dedup.groups(), *COLUMNS) == reference_exact_dedup(
        first_batch + second_batch
    )
    verdicts = rows(
        dedup.verdicts().where("doc_id < 10"), "doc_id", "first_id", "is_copy"
    )
    assert verdicts == [(3, 7, True), (4, 4, False), (7, 7, False), (8, 7, True)]
    state_df = spark.read.format("statestore").load(str(checkpoint))
    assert state_df.count() == dedup.groups().where("kept").count()


def test_hash_collisions_are_resolved_by_byte_comparison(deliver, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    records = [(n, f"text {n % 1_500}") for n in range(2_000)] + [
        (2_000, ""),
        (2_001, None),
    ]
    dedup = deliver(records, key_bytes=1)

    assert dedup.verdicts().where("variant != ''").count() > 1_000
    assert rows(dedup.groups(), *COLUMNS) == reference_exact_dedup(records)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    records = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (2, None),
        (3, " "),
        (4, ""),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    deduped_df = drop_exact_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text", "location") == [
        (None, "b", "mine"),
        (1, "a", "mine"),
        (3, " ", "mine"),
    ]


def test_empty_source_directory_returns_no_groups(spark, tmp_path):
    assert rows(find_duplicate_groups(spark, str(tmp_path))) == []
