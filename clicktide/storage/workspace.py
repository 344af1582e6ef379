"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clicktide.storage.files import join_path

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would not be
    shared between machines, so there the setting is required.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktide-"))
    return sc.getCheckpointDir()


def unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(shared_folder(spark), "clicktide", f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless the session already configures it.

    By default, shuffle files remain until garbage collection and accumulate across materializations.
    """
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate their lineage.

    Unlike a checkpoint, Parquet is compressed, supports column pruning and gives the optimizer
    accurate size statistics, so Spark broadcasts the result in a join only if it really is small.
    """
    folder = unique_folder_path(rows.sparkSession, "stage")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
