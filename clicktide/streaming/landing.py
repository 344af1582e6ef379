"""Land the short-retention topic in date-partitioned event and quarantine tables.

Both are stored in the job's output folder and committed together by Spark's file sink::

    destination=events/partition_date=2025-03-17/
    destination=quarantine/partition_date=2025-03-17/
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.time import fits_timestamp, received_ms, utc_date
from clicktide.operators.decoding import EVENT_COLUMNS, REJECT_COLUMNS, is_valid
from clicktide.schemas import EVENT_SCHEMA, EVENT_FIELDS, TOPIC_SCHEMA
from clicktide.streaming.runtime import StreamJob, read_records, start_append_stream

EVENTS = "events"
QUARANTINE = "quarantine"

_COLUMNS_BY_DESTINATION = {EVENTS: EVENT_COLUMNS, QUARANTINE: REJECT_COLUMNS}
_LANDED_SCHEMA = f"{TOPIC_SCHEMA}, {EVENT_SCHEMA}, reason string, destination string, partition_date date"


def start_landing(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Start a query that appends valid records to ``events`` and invalid ones to ``quarantine``.

    Events are partitioned by UTC event date, which is null for out-of-range timestamps. Quarantined
    records keep their raw payload and rejection reason and are partitioned by UTC arrival date.
    Late and duplicate records are kept, and no shuffle is needed.
    """
    time_ms = F.when(~is_valid(), received_ms()).when(
        fits_timestamp(), F.col("event_time_ms")
    )
    routed_df = read_records(spark, job).select(
        F.when(is_valid(), EVENTS).otherwise(QUARANTINE).alias("destination"),
        utc_date(time_ms).alias("partition_date"),
        "arrival_seq",
        "topic_partition",
        "received_at",
        *[F.when(is_valid(), F.col(name)).alias(name) for name in EVENT_FIELDS],
        *[
            F.when(~is_valid(), F.col(name)).alias(name)
            for name in ("message_key", "payload")
        ],
        "reason",
    )
    return start_append_stream(
        routed_df, job, partition_by=["destination", "partition_date"]
    )


def read_landed(
    spark: SparkSession, folder: str, destination: str = EVENTS
) -> DataFrame:
    """Read the landed events, which every batch operator accepts, or the quarantined records."""
    landed_df = (
        spark.read.schema(_LANDED_SCHEMA)
        .parquet(folder)
        .where(F.col("destination") == destination)
    )
    return landed_df.select(*_COLUMNS_BY_DESTINATION[destination], "partition_date")


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and ``arrival_seq`` range for each destination and partition date."""
    return (
        spark.read.schema(_LANDED_SCHEMA)
        .parquet(folder)
        .groupBy("destination", "partition_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("arrival_seq").alias("first_arrival_seq"),
            F.max("arrival_seq").alias("last_arrival_seq"),
        )
    )
