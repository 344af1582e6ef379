"""Publish events to a topic, either in batch for historical replay or as a stream."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide import schemas
from clicktide.functions.codec import encode_event
from clicktide.functions.events import has_user
from clicktide.operators.timeline import Timeline, running_sum_scan
from clicktide.settings import require_positive
from clicktide.sources.topics import FolderTopic, Topic, open_topic, stream_files
from clicktide.storage import files
from clicktide.storage.ordered_files import released_ms
from clicktide.streaming.runtime import StreamJob, start_writer

# Default partition count for folder topics. Kafka topics use their own partitioning.
TOPIC_PARTITIONS = 12


def to_topic_records(
    events: DataFrame, partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Build records keyed by user, hash-partitioned on ``user_id`` (``arrival_seq`` if null)."""
    require_positive(partitions=partitions)
    partition_hash = F.when(has_user(), F.hash("user_id")).otherwise(
        F.hash("arrival_seq")
    )
    return events.select(
        "arrival_seq",
        F.pmod(partition_hash, F.lit(partitions)).alias("topic_partition"),
        F.col("user_id").alias("message_key"),
        encode_event().alias("payload"),
        "received_at",
    )


def publish_events(
    events: DataFrame,
    target: Topic | str,
    partitions: int = TOPIC_PARTITIONS,
    delivery: str | None = None,
) -> None:
    """Encode the events and append them to the topic, preserving arrival order per user.

    Kafka topics receive only keys and payloads. Folder topics are split into ``partitions`` and
    use ``delivery``, if given, as an idempotency key.
    """
    open_topic(target).publish(to_topic_records(events, partitions), delivery)


def start_publishing(
    spark: SparkSession,
    source: str,
    target: Topic | str,
    checkpoint: str,
    trigger_ms: int | None = StreamJob.trigger_ms,
    **source_options: str,
) -> StreamingQuery:
    """Publish events from Parquet files as they arrive in a folder.

    Across restarts, delivery is exactly-once for folder topics and at-least-once for Kafka.
    """

    def publish_batch(events: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(spark, files.join_path(checkpoint, "metadata"))
        )["id"]
        try:
            publish_events(events.persist(), target, delivery=f"{query_id}-{batch_id}")
        finally:
            events.unpersist()

    events = stream_files(spark, source, schemas.ARCHIVE_SCHEMA, **source_options)
    return start_writer(
        spark, events.writeStream.foreachBatch(publish_batch), checkpoint, trigger_ms
    )


def read_published_messages(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read a folder topic's messages and number them per key in consumption order."""
    messages = topic.read(spark).select(
        "message_key",
        "payload",
        released_ms().alias("released_ms"),
        "_metadata.row_index",
    )
    has_key = F.col("message_key").isNotNull()
    timeline = Timeline.of(
        messages.where(has_key), ["message_key"], ["released_ms", "row_index"]
    )
    return (
        timeline.scan(key_position=running_sum_scan(F.lit(1)))
        .rows.unionByName(messages.where(~has_key), allowMissingColumns=True)
        .select("message_key", "key_position", "payload")
    )
