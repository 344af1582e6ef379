"""Readers for a data directory with one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide import schemas
from clicktide.functions.events import has_user
from clicktide.operators.decoding import decode_records, select_valid_events
from clicktide.storage.files import join_path


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return join_path(data_dir, f"{table}.parquet")


def topic_path(data_dir: str) -> str:
    """Return the path of the stored topic in the data directory."""
    return table_path(data_dir, "activity_topic")


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of the stored topic."""
    return spark.read.schema(schemas.TOPIC_SCHEMA).parquet(topic_path(data_dir))


def read_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored topic and return its valid events."""
    return select_valid_events(decode_records(topic(spark, data_dir)))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived events as received, including those without a user."""
    return spark.read.schema(schemas.ARCHIVE_SCHEMA).parquet(
        table_path(data_dir, "activity_archive")
    )


def read_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived events that have a user ID."""
    return archive(spark, data_dir).where(has_user())


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the backfill events that devices uploaded late."""
    return spark.read.schema(schemas.BACKFILL_SCHEMA).parquet(
        table_path(data_dir, "activity_backfill")
    )


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual labels that classify users as humans or bots."""
    return spark.read.schema(schemas.VERDICTS_SCHEMA).parquet(
        table_path(data_dir, "user_verdicts")
    )


def site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps site pages to sections."""
    return spark.read.schema(schemas.SITE_PAGES_SCHEMA).parquet(
        table_path(data_dir, "site_pages")
    )


def read_shared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the general-purpose ``events`` table and map it to this library's event schema."""
    df = spark.read.schema(schemas.SHARED_EVENTS_SCHEMA).parquet(
        table_path(data_dir, "events")
    )
    return from_shared_schema(df)


def from_shared_schema(df: DataFrame) -> DataFrame:
    """Map batch or streaming ``events`` rows that have a user and timestamp to the event schema."""
    return df.where(has_user() & F.col("ts").isNotNull()).select(
        F.col("user_id").cast("string"),
        F.col("event_id").cast("string"),
        "event_type",
        F.get_json_object("props", "$.k").alias("page_id"),
        F.unix_millis("ts").alias("event_time_ms"),
    )
