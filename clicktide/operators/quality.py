"""Data quality checks for malformed records, duplicates from retries and event id collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.codec import NO_USER
from clicktide.functions.time import floor_ms, received_ms
from clicktide.operators.decoding import decode_records, is_malformed, is_valid
from clicktide.operators.joins import lookup_join
from clicktide.schemas import EVENT_FIELDS
from clicktide.settings import MINUTE_MS
from clicktide.storage.workspace import materialize


def compute_topic_quality(
    records: DataFrame, interval_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Report bad records, wrong keys, key skew and payload size per partition and arrival interval."""
    count_conditions = {
        "record_count": F.lit(True),
        "malformed_count": is_malformed(),
        "no_user_count": F.col("reason") == NO_USER,
        "missing_time_count": is_valid() & (F.col("event_time_ms") == 0),
        "wrong_key_count": is_valid()
        & ~F.col("message_key").eqNullSafe(F.col("user_id")),
    }
    keyed_count = F.when(
        F.col("message_key").isNotNull(), F.col("record_count")
    ).otherwise(0)
    return (
        decode_records(records)
        .withColumn("interval_start_ms", floor_ms(received_ms(), interval_ms))
        .groupBy("topic_partition", "interval_start_ms", "message_key")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.max(F.coalesce(F.octet_length("payload"), F.lit(0))).alias(
                "payload_bytes"
            ),
        )
        .groupBy("topic_partition", "interval_start_ms")
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            F.max(keyed_count).alias("top_key_count"),
            F.max("payload_bytes").cast("bigint").alias("max_payload_bytes"),
        )
    )


def find_strict_stop_points(records: DataFrame) -> DataFrame:
    """Find where strict decoding stops in each partition and count the blocked records.

    The stop points, one row per partition, are materialized so that Spark knows their size and
    broadcasts them. The second pass then reads only positions and shuffles only counts.
    """
    stop_points = materialize(
        decode_records(records)
        .where(is_malformed())
        .groupBy("topic_partition")
        .agg(
            F.min("arrival_seq").alias("stop_arrival_seq"),
            F.min_by("payload", "arrival_seq").alias("stop_payload"),
        )
    )
    blocked_count = F.count_if(F.col("arrival_seq") >= F.col("stop_arrival_seq"))
    return (
        records.join(stop_points, "topic_partition", "left")
        .groupBy("topic_partition")
        .agg(
            (F.count("*") - blocked_count).alias("decoded_count"),
            blocked_count.alias("blocked_count"),
        )
        .join(stop_points, "topic_partition", "left")
        .select(*stop_points.columns, "decoded_count", "blocked_count")
    )


def deduplicate(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its first ``arrival_seq`` and its ``copy_count``."""
    return (
        events.groupBy(*EVENT_FIELDS)
        .agg(
            F.min("arrival_seq").alias("arrival_seq"), F.count("*").alias("copy_count")
        )
        .select("arrival_seq", *EVENT_FIELDS, "copy_count")
    )


def event_id_collisions(events: DataFrame) -> DataFrame:
    """Find event ids shared by different events. Exact duplicates do not count as collisions.

    A first pass finds the id hashes that occur more than once; only their rows are compared.
    """
    hashed = events.where(F.col("event_id").isNotNull()).withColumn(
        "hash", F.xxhash64("event_id")
    )
    dup_hashes = materialize(
        hashed.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    return (
        deduplicate(
            lookup_join(hashed, dup_hashes, "hash", "arrival_seq", how="left_semi")
        )
        .groupBy("event_id")
        .agg(
            F.sum("copy_count").alias("row_count"),
            F.count("*").alias("distinct_events"),
            F.count_distinct("user_id").alias("distinct_users"),
        )
        .where(F.col("distinct_events") > 1)
    )
