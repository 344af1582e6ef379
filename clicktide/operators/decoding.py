"""Decode raw topic records and split them into valid events and rejected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions import codec
from clicktide.schemas import EVENT_FIELDS

EVENT_COLUMNS = ("arrival_seq", *EVENT_FIELDS, "topic_partition", "received_at")
REJECT_COLUMNS = (
    "arrival_seq",
    "topic_partition",
    "message_key",
    "payload",
    "received_at",
    "reason",
)


def is_valid() -> Column:
    """Return whether a decoded record is well-formed and has a user ID."""
    return F.col("reason").isNull()


def is_malformed() -> Column:
    """Return whether a decoded record violates the message format. A missing user ID does not."""
    return F.coalesce(F.col("reason").isin(*codec.MALFORMED_REASONS), F.lit(False))


def decode_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add the five event fields and a rejection ``reason`` to a batch or streaming DataFrame.

    ``reason`` is null for a valid event. The event fields of a malformed record are undefined.
    With ``strict``, a malformed record fails the job with an error that identifies the record.
    """
    decoded = codec.decode_payloads(records)
    if not strict:
        return decoded
    error_message = F.format_string(
        "Malformed record (%s) at arrival_seq %s of partition %s: %s",
        "reason",
        "arrival_seq",
        "topic_partition",
        "payload",
    )
    return decoded.withColumn(
        "reason",
        F.when(is_malformed(), F.raise_error(error_message)).otherwise(F.col("reason")),
    )


def select_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the valid events from decoded records, with their ingestion metadata."""
    return decoded.where(is_valid()).select(*EVENT_COLUMNS)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the invalid records in their raw form, with the rejection reason."""
    return decoded.where(~is_valid()).select(*REJECT_COLUMNS)
