"""Backfill stored tables with late-arriving events uploaded by devices.

Events are keyed by user ID, event ID and event time. Each job initializes its table from the
archive on the first run, then atomically upserts only the changed rows. An interrupted job can
safely be rerun with the same or additional uploads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.events import has_user
from clicktide.operators import sessions
from clicktide.operators.counts import count_tumbling_windows
from clicktide.settings import COUNT_WINDOW_MS, SESSION_GAP_MS
from clicktide.storage.files import join_path
from clicktide.storage.keyed_table import (
    KeyedTable,
    open_table,
    null_safe_join_condition,
)
from clicktide.storage.workspace import materialize

EVENT_KEY = ("user_id", "event_id", "event_time_ms")
WINDOW_KEY = ("user_id", "window_start_ms")

_CORRECTION_TYPE = (
    "struct<upload_seq: bigint, original: struct<event_type: string, page_id: string>>"
)


def merge_events(archive: DataFrame, uploads: DataFrame, folder: str) -> KeyedTable:
    """Insert new events, apply event type or page corrections, and ignore duplicates.

    The table is initialized with the first arrival per event key, which the latest upload
    overrides. ``merge_result`` records how a row differs from its initial state, and ``correction``
    holds the applied upload's sequence number and the original values. Uploads without a user ID
    are written to the table returned by :func:`get_rejected_uploads_table`.
    """
    first_arrivals = (
        archive.where(has_user())
        .groupBy(*EVENT_KEY)
        .agg(F.min_by(F.struct("event_type", "page_id"), "arrival_seq").alias("first"))
        .select(
            *EVENT_KEY,
            "first.*",
            F.lit("unchanged").alias("merge_result"),
            F.lit(None).cast(_CORRECTION_TYPE).alias("correction"),
        )
    )
    table = open_table(join_path(folder, "events"), EVENT_KEY, first_arrivals)
    get_rejected_uploads_table(uploads.sparkSession, folder).upsert(
        uploads.where(~has_user()).distinct()
    )

    latest_uploads = materialize(
        uploads.where(has_user())
        .groupBy(*EVENT_KEY)
        .agg(F.max(F.struct("upload_seq", "event_type", "page_id")).alias("newest"))
    ).alias("upload")
    # If the uploads are small enough, Spark broadcasts them and avoids shuffling the table.
    join_condition = null_safe_join_condition("upload", "stored", EVENT_KEY)
    matched_events = (
        table.read().alias("stored").join(latest_uploads, join_condition, "left_semi")
    )
    uploaded_values = F.struct("newest.event_type", "newest.page_id")
    original_values = F.when(
        F.col("correction").isNotNull(), F.col("correction.original")
    ).when(F.col("merge_result").isNotNull(), F.struct("event_type", "page_id"))
    merge_result = (
        F.when(original_values.isNull(), "inserted")
        .when(original_values == uploaded_values, "unchanged")
        .otherwise("updated")
    )
    upload_seq = F.col("newest.upload_seq")
    applied_seq = F.col("correction.upload_seq")
    table.upsert(
        latest_uploads.join(matched_events, join_condition, "left")
        .where(applied_seq.isNull() | (applied_seq < upload_seq))
        .select(
            *[f"upload.{name}" for name in EVENT_KEY],
            "newest.event_type",
            "newest.page_id",
            merge_result.alias("merge_result"),
            F.struct(upload_seq, original_values.alias("original")).alias("correction"),
        )
    )
    return table


def get_rejected_uploads_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of uploads that :func:`merge_events` rejected for a missing user ID."""
    return KeyedTable(spark, join_path(folder, "uploads_without_user"), ["upload_seq"])


def upsert_window_counts(
    archive: DataFrame,
    uploads: DataFrame,
    folder: str,
    window_ms: int = COUNT_WINDOW_MS,
) -> KeyedTable:
    """Add uploaded events that the archive lacks to the per-user window counts.

    ``added_count`` is set to the number of such events rather than raised, so none counts twice.
    """
    initial_counts = count_tumbling_windows(
        archive.where(has_user()), window_ms
    ).select(*WINDOW_KEY, "event_count", _bigint_literal(0).alias("added_count"))
    table = open_table(join_path(folder, "window_counts"), WINDOW_KEY, initial_counts)

    added_counts = count_tumbling_windows(
        _find_new_events(archive, uploads, folder), window_ms
    ).select(*WINDOW_KEY, F.col("event_count").alias("now_added"))
    archived_count = F.coalesce(
        F.col("event_count") - F.col("added_count"), _bigint_literal(0)
    )
    table.upsert(
        added_counts.join(table.read(), list(WINDOW_KEY), "left")
        .where(~F.col("now_added").eqNullSafe(F.col("added_count")))
        .select(
            *WINDOW_KEY,
            (archived_count + F.col("now_added")).alias("event_count"),
            F.col("now_added").alias("added_count"),
        )
    )
    return table


def repair_sessions(
    archive: DataFrame, uploads: DataFrame, folder: str, gap_ms: int = SESSION_GAP_MS
) -> KeyedTable:
    """Extend, merge and insert sessions for uploaded events missing from the archive.

    Reuses the affected users' stored sessions to avoid re-sessionizing their archived events.
    ``former_sessions`` is the number of archived sessions contained in each resulting session.
    """
    initial_sessions = sessions.sessions(archive.where(has_user()), gap_ms).withColumns(
        {"added_count": _bigint_literal(0), "former_sessions": _bigint_literal(1)}
    )
    table = open_table(
        join_path(folder, "sessions"), sessions.SESSION_KEY, initial_sessions
    )

    new_events = _find_new_events(archive, uploads, folder)
    stored_sessions = table.read().join(
        new_events.select("user_id").distinct(), "user_id", "left_semi"
    )
    stored_spans = stored_sessions.select(
        "user_id",
        F.col("session_start_ms").alias("first_ms"),
        F.col("session_end_ms").alias("last_ms"),
        (F.col("event_count") - F.col("added_count")).alias("event_count"),
        _bigint_literal(0).alias("added_count"),
        F.col("added_count").alias("added_before"),
        "former_sessions",
        F.lit(True).alias("is_stored"),
    )
    new_spans = sessions.aggregate_time_spans(
        new_events, [sessions.time_bucket_start(gap_ms)]
    ).withColumns(
        {
            "added_count": F.col("event_count"),
            "added_before": _bigint_literal(0),
            "former_sessions": _bigint_literal(0),
            "is_stored": F.lit(False),
        }
    )
    spans = materialize(
        sessions.sessionize_spans(
            stored_spans.unionByName(new_spans.drop("cell_ms")), gap_ms
        )
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("added_count", "added_before", "former_sessions")
    ]
    changed_sessions = sessions.merge_spans(spans, *sum_exprs).where(
        "added_count != added_before"
    )
    superseded_sessions = spans.where(
        F.col("is_stored") & (F.col("first_ms") != F.col("session_start_ms"))
    )
    table.upsert(
        changed_sessions.drop("added_before"),
        deleted=superseded_sessions.select(
            "user_id", F.col("first_ms").alias("session_start_ms")
        ),
    )
    return table


def _find_new_events(archive: DataFrame, uploads: DataFrame, folder: str) -> DataFrame:
    """Store the uploaded event keys missing from the archive and return all keys stored so far.

    A single aggregation over the union of both tables acts as an anti-join and deduplicates keys.
    """

    def select_event_keys(events: DataFrame, is_archived: bool) -> DataFrame:
        return events.where(has_user()).select(
            *EVENT_KEY, F.lit(is_archived).alias("is_archived")
        )

    added_events_table = KeyedTable(
        uploads.sparkSession, join_path(folder, "added_events"), EVENT_KEY
    )
    added_events_table.upsert(
        select_event_keys(uploads, is_archived=False)
        .union(select_event_keys(archive, is_archived=True))
        .groupBy(*EVENT_KEY)
        .agg(F.bool_or("is_archived").alias("is_archived"))
        .where(~F.col("is_archived"))
        .select(*EVENT_KEY)
    )
    return added_events_table.read()


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
