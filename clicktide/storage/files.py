"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# Spark's _SUCCESS marker can be disabled, so completed folders get a separate marker.
COMPLETE_MARKER = "_COMPLETE"


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a folder path."""
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system, including mounts."""
    file_system, _ = _resolve(spark, path)
    return file_system.getUri().getScheme() == "file"


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_once(
    rows: DataFrame, folder: str, keep_empty: bool = True, **options: str | int
) -> str | None:
    """Idempotently write ``rows`` as Parquet under ``folder`` and return the output path.

    Each attempt writes to its own subfolder and is committed by a completion marker, so failed
    attempts need no cleanup. If ``keep_empty`` is false, empty output is discarded and ``None`` is
    returned.
    """
    spark = rows.sparkSession
    if completed := list_completed(spark, folder):
        return completed[0]
    registry = OwnedFolderRegistry(spark)
    attempt_dir = join_path(registry.claim(folder), uuid.uuid4().hex)
    rows.write.options(**options).parquet(attempt_dir)
    if not keep_empty and spark.read.schema(rows.schema).parquet(attempt_dir).isEmpty():
        registry.discard(folder)
        return None
    write_text(spark, join_path(attempt_dir, COMPLETE_MARKER), "")
    return attempt_dir


def list_completed(spark: SparkSession, pattern: str) -> list[str]:
    """List the completed :func:`write_once` output paths under folders that match a glob."""
    markers = glob_paths(spark, join_path(pattern, "*", COMPLETE_MARKER))
    return [marker.rpartition("/")[0] for marker in markers]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file from the driver, without running a Spark job."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def set_modification_time(spark: SparkSession, path: str, time_ms: int) -> None:
    """Set a file's modification time. An object store sets its own when the file is moved."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.setTimes(hadoop_path, time_ms, -1)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system."""
    file_system, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


class OwnedFolderRegistry:
    """Tracks the folders created by this run and restricts deletion to them."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: set[str] = set()

    def claim(self, folder: str) -> str:
        """Register a folder that is about to be written, unless it already exists."""
        if not exists(self._spark, folder):
            self._created.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete the folder only if this run created it."""
        if folder in self._created:
            file_system, hadoop_path = _resolve(self._spark, folder)
            file_system.delete(hadoop_path, True)
            self._created.remove(folder)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
