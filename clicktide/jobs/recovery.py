"""Recover events that were quarantined only because their payloads contained unknown fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.codec import UNKNOWN_FIELD, decode_payloads
from clicktide.operators.decoding import (
    EVENT_COLUMNS,
    REJECT_COLUMNS,
    rejected_records,
    select_valid_events,
)
from clicktide.schemas import EVENT_FIELDS
from clicktide.storage.files import join_path
from clicktide.storage.keyed_table import KeyedTable, open_table
from clicktide.storage.workspace import materialize
from clicktide.streaming.landing import EVENTS, QUARANTINE, read_landed

_KEY = ["arrival_seq"]


def recover_landed(spark: SparkSession, landed: str, folder: str) -> None:
    """Recover quarantined records from a landing job's output into the tables in ``folder``.

    Landed files are immutable, so the first run copies both tables; later runs use those copies.
    """
    events = read_landed(spark, landed).select(
        *EVENT_COLUMNS, F.lit("landed").alias("status")
    )
    quarantined = read_landed(spark, landed, QUARANTINE).select(*REJECT_COLUMNS)
    open_table(join_path(folder, EVENTS), _KEY, events)
    open_table(join_path(folder, QUARANTINE), _KEY, quarantined)
    recover_quarantine(spark, folder)


def recover_quarantine(spark: SparkSession, folder: str) -> None:
    """Reprocess quarantined records, ignoring unknown fields, and move valid ones to events.

    Records that are still invalid get an updated rejection reason. Events are upserted by key
    before being deleted from quarantine, so a run interrupted between the writes is safe to retry.
    """
    events_table, quarantine_table = _get_tables(spark, folder)
    # UNKNOWN_FIELD takes precedence over every reason except invalid JSON, so records rejected for
    # other reasons cannot change.
    candidates = (
        quarantine_table.read().where(F.col("reason") == UNKNOWN_FIELD).drop("reason")
    )
    decoded = materialize(decode_payloads(candidates, ignore_unknown_fields=True))
    if decoded.isEmpty():
        return
    recovered = select_valid_events(decoded)
    events_table.upsert(recovered.withColumn("status", F.lit("recovered")))
    quarantine_table.upsert(rejected_records(decoded), deleted=recovered)


def get_record_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records with status ``landed``, ``recovered`` or ``quarantined`` (with payload)."""
    events, quarantine = (table.read() for table in _get_tables(spark, folder))
    quarantined = quarantine.withColumn("status", F.lit("quarantined"))
    return events.unionByName(quarantined, allowMissingColumns=True).select(
        "arrival_seq", "status", *EVENT_FIELDS, "payload", "reason"
    )


def _get_tables(spark: SparkSession, folder: str) -> list[KeyedTable]:
    return [
        KeyedTable(spark, join_path(folder, name), _KEY)
        for name in (EVENTS, QUARANTINE)
    ]
