"""Audits of watermarks and late data."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import lateness
from clicktide.operators.decoding import decode_records
from clicktide.sources import tables
from clicktide.storage.workspace import materialize


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived events that arrived after their one-minute window closed."""
    columns = ["arrival_seq", "user_id", "event_id", "event_time_ms"]
    return lateness.late_events(
        tables.read_user_events(spark, data_dir).select(*columns)
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived events and windows that each candidate watermark delay would drop."""
    return lateness.sweep_watermark_delays(tables.read_user_events(spark, data_dir))


def late_click_window_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's sliding windows that dropped late clicks and flag any missed alerts."""
    return lateness.compute_late_click_losses(
        _materialize_topic_events(spark, data_dir, "user_id", "event_type")
    )


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's watermark lag and open window count per minute."""
    return lateness.watermark_progress(tables.read_topic_events(spark, data_dir))


def partition_watermark_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late events per topic partition under the fastest vs. slowest partition's watermark."""
    return lateness.compute_partition_lag(
        _materialize_topic_events(spark, data_dir, "topic_partition")
    )


def assigned_record_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a timestamp and watermark, using ingestion time for malformed records."""
    return lateness.assign_record_times(decode_records(tables.topic(spark, data_dir)))


def _materialize_topic_events(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize selected topic event columns for operators that scan their input repeatedly."""
    events = tables.read_topic_events(spark, data_dir)
    return materialize(events.select("arrival_seq", "event_time_ms", *columns))
