"""Sources for the raw topic, backed by a Kafka broker or a folder of Parquet files.

All sources start at the earliest record and return :data:`clicktide.schemas.TOPIC_SCHEMA` rows.
"""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide import schemas
from clicktide.storage import ordered_files
from clicktide.storage.files import join_path
from clicktide.storage.workspace import unique_folder_path

KAFKA_SCHEME = "kafka://"
DEFAULT_TOPIC = "user-activity"

# Producer settings: wait for all replicas, retry three times, compress with snappy.
PRODUCER_DEFAULTS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.compression.type": "snappy",
}

_MAX_BROKER_PARTITIONS = 2**17
_FILES_PER_SEND_BATCH = 10


def stream_files(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet file, or the existing and new files in a folder, oldest first."""
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .options(**options)
    )
    # The file source rejects the path of a single file but accepts a glob that matches it.
    return reader.parquet(join_path(parent or ".", f"{{{name}}}"))


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files.

    Rows may be in any order within a micro-batch, but files in later micro-batches must contain
    later arrivals. ``options``, such as ``maxFilesPerTrigger``, are passed to Spark's stream
    reader or writer.
    """

    # Whether ``arrival_seq`` also defines the arrival order across partitions.
    has_total_order: ClassVar[bool] = True

    location: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the records as a streaming DataFrame."""
        return stream_files(spark, self.location, schemas.TOPIC_SCHEMA, **self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current records as a batch DataFrame."""
        return spark.read.schema(schemas.TOPIC_SCHEMA).parquet(
            self.location, recursiveFileLookup=True
        )

    def publish(self, records: DataFrame, delivery_id: str | None = None) -> None:
        """Append records so that a stream reads them in arrival order.

        A ``delivery_id`` makes the append idempotent: a retry publishes only the missing files.
        """
        staging_dir = join_path(
            self.location, "_staging", delivery_id or uuid.uuid4().hex
        )
        paths = ordered_files.write_files(
            records.orderBy("arrival_seq"), staging_dir, **self.options
        )
        ordered_files.release(records.sparkSession, paths, self.location)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka-0-10`` package.

    No consumer group is set: each job tracks its offsets in its checkpoint and reads the whole
    topic. A backlog is read as one micro-batch, since splitting it would make some jobs treat
    events as late. ``options``, such as ``maxOffsetsPerTrigger``, are passed to the connector and
    override the defaults.
    """

    has_total_order: ClassVar[bool] = False

    servers: str
    name: str = DEFAULT_TOPIC
    records_per_wave: int = 50_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, tasks: int) -> dict[str, str]:
        """Return options to read from the earliest offset and split large partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(tasks),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return options for durable, ordered writes."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            # Prevent retries from reordering records.
            "kafka.max.in.flight.requests.per.connection": "1",
            **PRODUCER_DEFAULTS,
            **self.options,
        }

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the records as a streaming DataFrame."""
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return from_broker_schema(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, records: DataFrame, delivery_id: str | None = None) -> None:
        """Send records in arrival order per key. A repeated ``delivery_id`` is not deduplicated."""
        for batch_df in to_broker_batches(records, self.records_per_wave):
            batch_df.write.format("kafka").options(**self.writer_options()).mode(
                "append"
            ).save()


@dataclass(frozen=True)
class BrokerDump:
    """A Parquet dump of rows from Spark's Kafka source, read like a live topic."""

    has_total_order: ClassVar[bool] = False

    location: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the records as a streaming DataFrame."""
        broker_df = stream_files(
            spark, self.location, schemas.BROKER_SCHEMA, **self.options
        )
        return from_broker_schema(broker_df)


Topic = FolderTopic | KafkaTopic | BrokerDump


def open_topic(
    location: Topic | str, options: Mapping[str, str] | None = None
) -> Topic:
    """Resolve a ``kafka://host:port[,host:port...][/name]`` URI or a folder path to a topic."""
    if not isinstance(location, str):
        return location
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(location, options or {})
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name or DEFAULT_TOPIC, options=options or {})


def from_broker_schema(df: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the topic schema.

    ``arrival_seq`` is unique and follows each partition's offset order, regardless of timestamps.
    Jobs that need a total order across partitions derive one for each micro-batch.
    """
    return df.select(
        (F.col("offset") * _MAX_BROKER_PARTITIONS + F.col("partition")).alias(
            "arrival_seq"
        ),
        F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("received_at"),
    )


def record_offset() -> Column:
    """Return the partition offset of each record produced by :func:`from_broker_schema`."""
    return F.expr(f"arrival_seq div {_MAX_BROKER_PARTITIONS} AS record_offset")


def decode_offset(arrival_seq: int) -> int:
    """Return the :func:`record_offset` for a single ``arrival_seq`` value."""
    return arrival_seq // _MAX_BROKER_PARTITIONS


def to_broker_batches(records: DataFrame, wave_size: int) -> Iterator[DataFrame]:
    """Yield key/value DataFrames to be written sequentially to Spark's Kafka sink.

    The producer partitions by key, so the topic may have any number of partitions. Ordering
    requires a single writer per key, so large inputs are split into consecutive batches of at most
    ``wave_size`` records. This bounds how much one task sorts and may resend on retry.
    """
    null_key_salt = F.when(F.col("message_key").isNull(), F.col("arrival_seq"))
    for batch_df in _split_into_batches(
        records.select("arrival_seq", "message_key", "payload"), wave_size
    ):
        sorted_df = batch_df.repartition(
            "message_key", null_key_salt
        ).sortWithinPartitions("arrival_seq")
        yield sorted_df.selectExpr("message_key AS key", "payload AS value")


def _split_into_batches(records: DataFrame, wave_size: int) -> Iterator[DataFrame]:
    """Yield consecutive ``arrival_seq`` ranges, staged once so each reads only its own files."""
    if records.count() <= wave_size:
        yield records
        return
    spark = records.sparkSession
    files_per_batch = min(_FILES_PER_SEND_BATCH, wave_size)
    paths = ordered_files.write_files(
        records.orderBy("arrival_seq"),
        unique_folder_path(spark, "waves"),
        maxRecordsPerFile=wave_size // files_per_batch,
    )
    for start in range(0, len(paths), files_per_batch):
        yield spark.read.schema(records.schema).parquet(
            *paths[start : start + files_per_batch]
        )
