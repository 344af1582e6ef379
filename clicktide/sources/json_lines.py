"""Export and read events as JSON Lines in the message format, partitioned by UTC arrival date.

Exports are numbered, and each date resolves to the latest completed export that contains it::

    export_date=2025-03-16/export_no=0/
    export_date=2025-03-17/export_no=0/    superseded
    export_date=2025-03-17/export_no=1/
    _finished/0, _finished/1

An export therefore replaces all of its dates atomically and never deletes files that are being
read. Cleanup of superseded partitions is left to a retention policy.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.codec import MESSAGE_FIELDS, MESSAGE_SCHEMA, encode_event
from clicktide.functions.time import received_ms, utc_date
from clicktide.storage import files

_LINE_SCHEMA = f"{MESSAGE_SCHEMA}, export_date date, export_no int"
_STARTED, _FINISHED = "_started", "_finished"
# Spark's placeholder for a null value in a partition path.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def export_json_lines(events: DataFrame, folder: str) -> None:
    """Write events as JSON Lines, replacing only the dates present in ``events``.

    The rebalance hint coalesces small dates into few files and splits large ones across tasks.
    Concurrent exports to the same folder are not supported.
    """
    spark = events.sparkSession
    export_no = max(_list_export_numbers(spark, folder, _STARTED), default=-1) + 1
    files.write_text(spark, files.join_path(folder, _STARTED, str(export_no)), "")
    (
        events.select(
            encode_event().alias("value"), utc_date(received_ms()).alias("export_date")
        )
        .hint("rebalance", "export_date")
        .withColumn("export_no", F.lit(export_no))
        .write.mode("append")
        .partitionBy("export_date", "export_no")
        .text(folder)
    )
    files.write_text(spark, files.join_path(folder, _FINISHED, str(export_no)), "")


def read_json_lines(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read exported events with their ``export_date``, failing on any malformed line.

    A streaming read skips exports superseded before it started and picks up new ones as they appear.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.json(folder, schema=_LINE_SCHEMA, mode="FAILFAST")
    export_no = F.coalesce("export_no", F.lit(-1))
    latest_no = _latest_export_number(spark, folder)
    fields = [F.col(name).alias(column) for column, name in MESSAGE_FIELDS.items()]
    is_current = export_no >= latest_no if streaming else export_no == latest_no
    return lines.where(is_current).select("export_date", *fields)


def _latest_export_number(spark: SparkSession, folder: str) -> Column:
    """Return the latest completed export number for each row's date, or -1 if there is none."""
    finished = _list_export_numbers(spark, folder, _FINISHED)
    latest = {_NULL_DATE_PARTITION: -1}
    for path in files.glob_paths(
        spark, files.join_path(folder, "export_date=*", "export_no=*")
    ):
        export_date, export_no = re.search(
            r"export_date=([^/]+)/export_no=(\d+)$", path
        ).groups()
        if int(export_no) in finished:
            latest[export_date] = max(latest.get(export_date, -1), int(export_no))
    latest_by_date = F.map_from_arrays(
        F.lit(list(latest)), F.lit(list(latest.values()))
    )
    export_date = F.coalesce(
        F.col("export_date").cast("string"), F.lit(_NULL_DATE_PARTITION)
    )
    return F.coalesce(F.try_element_at(latest_by_date, export_date), F.lit(-1))


def _list_export_numbers(spark: SparkSession, folder: str, status: str) -> set[int]:
    return set(map(int, files.list_names(spark, files.join_path(folder, status))))
