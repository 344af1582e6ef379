import pytest
from pyspark.sql import functions as F

from clicktide import schemas
from clicktide.jobs import backfill
from clicktide.plans import backfill_sql
from clicktide.sources import tables
from tests.support import (
    T0,
    Event,
    archive,
    assert_same_rows,
    create_df,
    rows,
    run_sql,
    mark_incomplete,
)


def uploads(spark, events_by_seq: dict[int, Event]):
    values = [(seq, *event.fields(), T0) for seq, event in events_by_seq.items()]
    return create_df(spark, schemas.BACKFILL_SCHEMA, values)


@pytest.mark.parametrize(
    ("update", "name", "sql"),
    [
        (backfill.merge_events, "events", backfill_sql.BACKFILL_EVENT_MERGE),
        (
            backfill.upsert_window_counts,
            "window_counts",
            backfill_sql.BACKFILL_MINUTE_COUNT_UPSERT,
        ),
        (backfill.repair_sessions, "sessions", backfill_sql.BACKFILL_SESSION_REPAIR),
    ],
    ids=["events", "window counts", "sessions"],
)
def test_incremental_backfill_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, tmp_path, update, name, sql
):
    archive_df = tables.archive(spark, awkward_dir)
    upload_df = tables.backfill(spark, awkward_dir)
    is_first_batch = F.col("upload_seq") < 150
    expected = run_sql(awkward_dir, sql)

    update(archive_df, upload_df.where(is_first_batch), str(tmp_path))
    update(archive_df, upload_df.where(~is_first_batch), str(tmp_path))
    # Simulate a crash just before the second run commits.
    mark_incomplete(max((tmp_path / name).glob("versions-*")))
    table = update(archive_df, upload_df.where(~is_first_batch), str(tmp_path))
    assert_same_rows(table.read().select(expected.column_names), expected)

    table = update(archive_df, upload_df, str(tmp_path))
    assert_same_rows(table.read().select(expected.column_names), expected)


def test_older_upload_does_not_overwrite_newer_upload(spark, tmp_path):
    archive_df = archive(spark, [Event("u", 5, page="archived", id=None)])
    for seq, page in [(2, None), (1, "older")]:
        upload_df = uploads(spark, {seq: Event("u", 5, page=page, id=None)})
        table = backfill.merge_events(archive_df, upload_df, str(tmp_path))

    assert rows(table.read(), "page_id", "merge_result") == [(None, "updated")]


def test_reverted_correction_marks_row_unchanged(spark, tmp_path):
    archive_df = archive(spark, [Event("u", 5, page="archived")])
    for seq, page in [(1, "corrected"), (2, "archived")]:
        upload_df = uploads(spark, {seq: Event("u", 5, page=page)})
        table = backfill.merge_events(archive_df, upload_df, str(tmp_path))

    assert rows(table.read(), "page_id", "merge_result") == [("archived", "unchanged")]


def test_uploads_with_null_user_are_quarantined_once(spark, tmp_path):
    upload_df = uploads(spark, {7: Event(None, 5)})
    for _ in range(2):
        table = backfill.merge_events(
            archive(spark, []), upload_df.union(upload_df), str(tmp_path)
        )

    assert rows(table.read()) == []
    assert rows(
        backfill.get_rejected_uploads_table(spark, str(tmp_path)).read(), "upload_seq"
    ) == [(7,)]


def test_backfilled_event_merges_adjacent_sessions(spark, tmp_path):
    archive_df = archive(spark, [Event("u", 0), Event("u", 60_000)])
    upload_df = uploads(
        spark, {1: Event("u", 30_000), 2: Event("u", 0), 3: Event("u", 90_001)}
    )

    assert rows(
        backfill.repair_sessions(archive_df, upload_df, str(tmp_path)).read()
    ) == [
        ("u", 0, 60_000, 3, 1, 2),
        ("u", 90_001, 90_001, 1, 1, 0),
    ]
