"""Streaming jobs that upsert into a table instead of appending to a log.

Each micro-batch becomes one version of a :class:`~clicktide.storage.keyed_table.KeyedTable`, so
reprocessing a batch is idempotent. A batch writes only its delta, and the totals are stored only
in the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.time import floor_ms, received_ms
from clicktide.operators import sketches
from clicktide.operators.lateness import is_closed
from clicktide.settings import ALLOWED_DELAY_MS, COUNT_WINDOW_MS, require_positive
from clicktide.storage.keyed_table import KeyedTable
from clicktide.streaming.batches import (
    MicroBatch,
    read_for_batches,
    start_micro_batches,
)
from clicktide.streaming.runtime import StreamJob

# Maximum counters per hour. Estimates undercount by at most 0.1% of the hour's events.
HEAVY_USER_CAPACITY = 1_000


def open_user_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by :func:`start_user_state`."""
    last_event_cols = ["last_arrival_seq", "last_event_time_ms", "last_page_id"]
    merge_exprs = [
        F.sum("event_count").alias("event_count"),
        *[
            F.max(F.struct(*last_event_cols))[name].alias(name)
            for name in last_event_cols
        ],
        F.max("max_event_time_ms").alias("max_event_time_ms"),
    ]
    return KeyedTable(spark, path, ["user_id"], merge_exprs)


def start_user_state(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Maintain each user's event count, last event by arrival order and maximum event time."""
    columns = [
        "user_id",
        F.lit(1).alias("event_count"),
        F.col("arrival_seq").alias("last_arrival_seq"),
        F.col("event_time_ms").alias("last_event_time_ms"),
        F.col("page_id").alias("last_page_id"),
        F.col("event_time_ms").alias("max_event_time_ms"),
    ]
    return _start_upsert_stream(
        spark, job, columns, open_user_state_table(spark, job.output)
    )


def open_live_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by :func:`start_live_counts`."""
    merge_exprs = [F.sum(name).alias(name) for name in ("event_count", "delayed_count")]
    return KeyedTable(spark, path, ["user_id", "window_start_ms"], merge_exprs)


def start_live_counts(
    spark: SparkSession,
    job: StreamJob,
    window_ms: int = COUNT_WINDOW_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> StreamingQuery:
    """Keep per-user window counts that show open windows at once and take in any late event.

    ``delayed_count`` counts the events received ``delay_ms`` or more after their window's end.
    """
    require_positive(window_ms=window_ms)
    start_ms = floor_ms("event_time_ms", window_ms)
    columns = [
        "user_id",
        start_ms.alias("window_start_ms"),
        F.lit(1).alias("event_count"),
        is_closed(start_ms, received_ms(), window_ms + delay_ms)
        .cast("int")
        .alias("delayed_count"),
    ]
    return _start_upsert_stream(
        spark, job, columns, open_live_counts_table(spark, job.output)
    )


def open_hourly_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by :func:`start_heavy_users`: one ``counters`` row per hour."""
    return KeyedTable(spark, path, ["hour_start_ms"])


def start_heavy_users(
    spark: SparkSession, job: StreamJob, capacity: int = HEAVY_USER_CAPACITY
) -> StreamingQuery:
    """Maintain a heavy-hitter sketch of at most ``capacity`` user counters per arrival hour."""
    require_positive(capacity=capacity)
    table = open_hourly_summary_table(spark, job.output)

    def merge_batch(batch: MicroBatch) -> None:
        counters = batch.cache(sketches.count_hourly_user_events(batch.events))
        if table.exists():
            hours = counters.select("hour_start_ms").distinct()
            counters = counters.unionByName(
                _explode_counters(table.read().join(hours, "hour_start_ms"))
            )
        summaries = (
            sketches.merge_heavy_hitter_counters(counters, capacity)
            .groupBy("hour_start_ms")
            .agg(F.collect_list(F.struct("user_id", "count")).alias("counters"))
        )
        table.upsert(summaries, version=batch.number)

    return start_micro_batches(
        read_for_batches(spark, job, ["user_id", "received_at"]), job, merge_batch
    )


def read_heavy_users(
    spark: SparkSession, path: str, capacity: int = HEAVY_USER_CAPACITY
) -> DataFrame:
    """Return each hour's heavy hitters from the stored sketches."""
    return sketches.heavy_users(
        _explode_counters(open_hourly_summary_table(spark, path).read()), capacity
    )


def _explode_counters(summaries: DataFrame) -> DataFrame:
    return summaries.select("hour_start_ms", F.inline("counters"))


def _start_upsert_stream(
    spark: SparkSession,
    job: StreamJob,
    columns: Sequence[Column | str],
    table: KeyedTable,
) -> StreamingQuery:
    def upsert_batch(batch: MicroBatch) -> None:
        table.upsert(batch.events, version=batch.number)

    return start_micro_batches(read_for_batches(spark, job, columns), job, upsert_batch)
