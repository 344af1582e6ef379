"""Write Parquet files so that a streaming source reads them in row order.

Spark writes the part files of a sorted DataFrame in parallel but streams a folder by modification
time. Files are therefore staged first and then published to the folder one at a time.
"""

import re
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.storage import files

# Spark names part files by the task's partition index and a per-task file counter.
_PART_FILE = re.compile(r"part-(\d+)-.*c(\d+)\..*parquet")


def write_files(df: DataFrame, folder: str, **options: str | int) -> list[str]:
    """Write ``df`` idempotently and return the part files still in ``folder``, in row order."""
    output_dir = files.write_once(df, folder, **options)
    parts = filter(
        None, map(_PART_FILE.fullmatch, files.list_names(df.sparkSession, output_dir))
    )
    sorted_parts = sorted(parts, key=lambda part: tuple(map(int, part.groups())))
    return [files.join_path(output_dir, part.string) for part in sorted_parts]


def release(spark: SparkSession, locations: Sequence[str], folder: str) -> None:
    """Move files into ``folder`` with increasing modification times, also used as name prefixes."""
    for path in locations:
        time.sleep(0.001)
        now_ms = time.time_ns() // 1_000_000
        files.set_modification_time(spark, path, now_ms)
        files.move(
            spark, path, files.join_path(folder, f"{now_ms}-{path.rpartition('/')[2]}")
        )


def released_ms() -> Column:
    """Return the publish time of each row's source file, parsed from the file name."""
    return F.substring_index("_metadata.file_name", "-", 1).cast("bigint")


def batch_reader_options(
    spark: SparkSession, folder: str, batches: int
) -> dict[str, str]:
    """Return reader options that split the published files into about ``batches`` micro-batches."""
    file_names = [
        name for name in files.list_names(spark, folder) if name.endswith(".parquet")
    ]
    return {"maxFilesPerTrigger": str(max(1, len(file_names) // batches))}
