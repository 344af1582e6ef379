"""Crash-safe upserts and deletes on plain Parquet.

Written folders are immutable. Each holds the result of a range of versions, and the table consists
of the smallest set of folders that covers all versions::

    versions-0000000000-0000000020/
    versions-0000000021-0000000021/

Write cost is proportional to the number of changed rows. As folders accumulate, recent ones are
compacted; an older one is rewritten only once the later changes have outgrown it.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.storage import files


def null_safe_join_condition(
    left: str, right: str, keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality condition on the join keys of two aliased tables."""
    return [F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}")) for key in keys]


class _Part(NamedTuple):
    first: int
    last: int
    location: str


class KeyedTable:
    """A single-writer table with one row per key.

    By default, the latest row replaces the previous one. If ``merge`` provides an aggregate, such
    as a sum, for every non-key column, the rows are aggregated instead and deletes are unsupported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        merge: Sequence[Column] = (),
        compact_after: int = 50,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._merge = merge
        self._compact_after = max(compact_after, 2)
        self._own = files.OwnedFolderRegistry(spark)

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first write."""
        return max((part.last for part in self._written()), default=-1)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version >= 0

    def read(
        self, only: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to keys in ``only`` and versions below ``before``."""
        if not (parts := self._current(before)):
            raise FileNotFoundError(f"no table has been written to {self._folder}")
        return self._combined(parts, only).where(~F.col("_deleted")).drop("_deleted")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Readers see the old rows until the write commits."""
        self._write(0, self.version + 1, df.withColumn("_deleted", F.lit(False)))

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
        retain: Column | None = None,
    ) -> bool:
        """Atomically upsert ``df`` and delete the keys in ``deleted``, which must not be in ``df``.

        Streaming jobs pass their batch ID as ``version``. Versions that are already committed are
        skipped, which makes replays idempotent. Rows that fail the ``retain`` predicate are dropped
        if this write triggers compaction. Returns whether anything was written.
        """
        latest_version = self.version
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return False

        if self._merge:
            df = df.groupBy(*self._keys).agg(*self._merge)
        changes = df.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self._keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(version, version, changes)
        if len(parts := self._current()) >= self._compact_after:
            self._compact(parts, retain)
        return True

    def _compact(self, parts: list[_Part], retain: Column | None) -> None:
        # Delete previously superseded parts. Those superseded now may still have active readers.
        for part in set(self._written()) - set(parts):
            self._own.discard(self._path(part.first, part.last))

        sizes = [files.size(self._spark, part.location) for part in parts]
        start = len(parts) - 2
        while start and (retain is not None or sizes[start - 1] <= sum(sizes[start:])):
            start -= 1
        compacted_df = self._combined(parts[start:])
        if start == 0:
            compacted_df = compacted_df.where(
                ~F.col("_deleted") & (True if retain is None else retain)
            )
        self._write(parts[start].first, parts[-1].last, compacted_df)

    def _combined(
        self, parts: Sequence[_Part], only: DataFrame | None = None
    ) -> DataFrame:
        """Merge the parts into one row per key, including tombstones marked ``_deleted``."""

        def read_parts(selected_parts: Sequence[_Part]) -> DataFrame:
            df = self._spark.read.parquet(*[part.location for part in selected_parts])
            return df if only is None else self._matched(df, only, "left_semi")

        if len(parts) == 1:
            return read_parts(parts).drop("_version")
        if self._merge:
            return read_parts(parts).groupBy(*self._keys, "_deleted").agg(*self._merge)
        changes = latest_df = read_parts(parts[1:])
        if len(parts) > 2:
            max_version = F.max("_version").over(Window.partitionBy(*self._keys))
            latest_df = (
                changes.withColumn("_top", max_version)
                .where("_version = _top")
                .drop("_top")
            )
        unchanged_df = self._matched(read_parts(parts[:1]), changes, "left_anti")
        return unchanged_df.unionByName(latest_df).drop("_version")

    def _matched(
        self, stored_df: DataFrame, other_df: DataFrame, how: str
    ) -> DataFrame:
        condition = null_safe_join_condition("stored", "other", self._keys)
        return stored_df.alias("stored").join(other_df.alias("other"), condition, how)

    def _current(self, before: int | None = None) -> list[_Part]:
        """Return the parts that make up the table, oldest first."""
        parts: list[_Part] = []
        for part in sorted(self._written(), key=lambda part: (-part.last, part.first)):
            if before is None or part.last < before:
                parts.insert(0, part)
                before = part.first
        return parts

    def _written(self) -> list[_Part]:
        return [
            _Part(*map(int, re.findall(r"versions-(\d+)-(\d+)", path)[-1]), path)
            for path in files.list_completed(
                self._spark, files.join_path(self._folder, "versions-*")
            )
        ]

    def _write(self, first_version: int, last_version: int, df: DataFrame) -> None:
        folder = self._own.claim(self._path(first_version, last_version))
        files.write_once(
            df.withColumn("_version", F.lit(last_version).cast("bigint")), folder
        )

    def _path(self, first_version: int, last_version: int) -> str:
        return files.join_path(
            self._folder, f"versions-{first_version:010d}-{last_version:010d}"
        )


def overwrite_table(df: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and return the stored rows."""
    table = KeyedTable(df.sparkSession, folder, keys)
    table.replace(df)
    return table.read()


def open_table(folder: str, keys: Sequence[str], initial_df: DataFrame) -> KeyedTable:
    """Open the table in ``folder``, initializing it with ``initial_df`` if it does not exist."""
    table = KeyedTable(initial_df.sparkSession, folder, keys)
    if not table.exists():
        table.replace(initial_df)
    return table
