"""Queries that backfill stored tables with late uploads.

Each query builds its table in a new folder, or updates it if given the folder of an earlier run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import backfill
from clicktide.sources import tables
from clicktide.storage.keyed_table import KeyedTable
from clicktide.storage.workspace import unique_folder_path


def backfill_event_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert new and corrected events into the event table, ignoring duplicate uploads."""
    return _run_backfill(backfill.merge_events, spark, data_dir, folder).drop(
        "correction"
    )


def backfill_minute_count_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert per-minute user counts to include events uploaded after their window closed."""
    return _run_backfill(backfill.upsert_window_counts, spark, data_dir, folder)


def backfill_session_repair(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply uploaded events to the session table, extending, merging and adding sessions."""
    return _run_backfill(backfill.repair_sessions, spark, data_dir, folder)


def _run_backfill(
    job: Callable[..., KeyedTable],
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
) -> DataFrame:
    archive = tables.archive(spark, data_dir)
    uploads = tables.backfill(spark, data_dir)
    return job(archive, uploads, folder or unique_folder_path(spark, "backfill")).read()
