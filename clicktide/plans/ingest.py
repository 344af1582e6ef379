"""Event ingestion and output: decoding, quarantine, landing, publishing, export and quality."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import recovery
from clicktide.jobs.publish import (
    publish_events,
    read_published_messages,
    start_publishing,
    to_topic_records,
)
from clicktide.operators import decoding, quality
from clicktide.plans.runs import catch_up
from clicktide.schemas import EVENT_FIELDS
from clicktide.sources import json_lines, tables
from clicktide.sources.topics import FolderTopic
from clicktide.storage.keyed_table import overwrite_table
from clicktide.storage.workspace import unique_folder_path
from clicktide.streaming import landing
from clicktide.streaming.replay import spool
from clicktide.streaming.runtime import await_termination


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic records into typed events, dropping any that are malformed or lack a user ID."""
    return tables.read_topic_events(spark, data_dir).select(
        "arrival_seq", *EVENT_FIELDS
    )


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize archived events as keyed messages without publishing them."""
    records = to_topic_records(tables.archive(spark, data_dir))
    return records.select("arrival_seq", "message_key", "payload")


def rejected_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine records that fail decoding and return them with their rejection reasons."""
    rejected = decoding.rejected_records(
        decoding.decode_records(tables.topic(spark, data_dir))
    )
    quarantine_path = folder or unique_folder_path(spark, "quarantine")
    return overwrite_table(rejected, quarantine_path, ["arrival_seq"]).drop(
        "received_at"
    )


def strict_decode_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic partition's first strict decoding failure and blocked record count."""
    return quality.find_strict_stop_points(tables.topic(spark, data_dir))


def topic_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per topic partition and ten-minute interval.

    Covers invalid records, missing timestamps, mismatched keys, key skew and payload size.
    """
    return quality.compute_topic_quality(tables.topic(spark, data_dir))


def topic_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing job and summarize the event table and quarantine by date partition."""
    return landing.landing_inventory(
        spark, catch_up(spark, data_dir, landing.start_landing)
    )


def quarantine_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records quarantined only for unknown fields and return every record's status."""
    landing_path = catch_up(spark, data_dir, landing.start_landing)
    recovery_path = unique_folder_path(spark, "recovery")
    recovery.recover_landed(spark, landing_path, recovery_path)
    return recovery.get_record_statuses(spark, recovery_path)


def publish_events_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the archive to a folder topic as JSON keyed by user and return the messages."""
    topic = FolderTopic(folder or unique_folder_path(spark, "topic"))
    publish_events(tables.archive(spark, data_dir), topic)
    return topic.read(spark).drop("received_at")


def stream_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive to a topic and read the messages back with per-key sequence numbers."""
    source, options = spool(tables.archive(spark, data_dir).orderBy("arrival_seq"))
    topic = FolderTopic(unique_folder_path(spark, "topic"))
    checkpoint = unique_folder_path(spark, "checkpoint")
    await_termination(
        start_publishing(spark, source, topic, checkpoint, trigger_ms=None, **options)
    )
    return read_published_messages(spark, topic)


def json_lines_export_reload(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the archive as date-partitioned JSON Lines and read it back."""
    folder = folder or unique_folder_path(spark, "export")
    json_lines.export_json_lines(tables.archive(spark, data_dir), folder)
    return json_lines.read_json_lines(spark, folder)


def deduplicated_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate producer retries in the archive, then write and return the resulting table."""
    events = quality.deduplicate(tables.archive(spark, data_dir))
    return overwrite_table(
        events, folder or unique_folder_path(spark, "events"), ["arrival_seq"]
    )


def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs shared by distinct archived events."""
    return quality.event_id_collisions(tables.archive(spark, data_dir))
