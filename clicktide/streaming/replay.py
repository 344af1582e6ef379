"""Replay stored rows through a streaming job in batches that simulate their arrival."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.time import floor_ms, received_ms
from clicktide.settings import HOUR_MS
from clicktide.storage import files, ordered_files
from clicktide.storage.workspace import unique_folder_path
from clicktide.streaming.runtime import StreamJob, await_termination

_DELIVERY_COLUMN = "delivery_ms"


def spool(
    df: DataFrame, num_batches: int = 3, row_count: int | None = None
) -> tuple[str, dict[str, str]]:
    """Write sorted rows to a new directory and return its path and stream reader options.

    The options split the stream into ``num_batches`` micro-batches. Pass ``row_count`` if it is
    known to avoid evaluating ``df`` twice.
    """
    row_count = df.count() if row_count is None else row_count
    spark = df.sparkSession
    spool_dir = unique_folder_path(df.sparkSession, "spool")
    staging_dir = files.join_path(spool_dir, "_staging")
    rows_per_file = row_count // num_batches + 1
    staged_files = ordered_files.write_files(
        df, staging_dir, maxRecordsPerFile=rows_per_file
    )
    ordered_files.release(spark, staged_files, spool_dir)
    return spool_dir, ordered_files.batch_reader_options(spark, spool_dir, num_batches)


def replay_in_deliveries(
    records: DataFrame,
    start_job: Callable[[SparkSession, StreamJob], StreamingQuery],
    output: str,
    checkpoint: str,
    period_ms: int = HOUR_MS,
) -> None:
    """Run the job to completion once per ``received_at`` period, oldest first.

    Each run resumes from the previous checkpoint and reads only the new period's records, as one
    micro-batch. The records are partitioned by period in a single pass.
    """
    spark = records.sparkSession
    staging_dir = unique_folder_path(spark, "deliveries")
    source_dir = unique_folder_path(spark, "inbox")
    job = StreamJob(source_dir, output, checkpoint, trigger_ms=None)
    (
        records.withColumn(_DELIVERY_COLUMN, floor_ms(received_ms(), period_ms))
        .write.partitionBy(_DELIVERY_COLUMN)
        .parquet(staging_dir)
    )
    partition_dirs = [
        name
        for name in files.list_names(spark, staging_dir)
        if name.startswith(_DELIVERY_COLUMN)
    ]
    for name in sorted(partition_dirs, key=lambda name: int(name.partition("=")[2])):
        files.move(
            spark, files.join_path(staging_dir, name), files.join_path(source_dir, name)
        )
        await_termination(start_job(spark, job))
    if not partition_dirs:
        # Run once on empty input so that the output is still readable.
        records.write.parquet(source_dir)
        await_termination(start_job(spark, job))
