"""Helpers for building small test inputs and comparing results."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from time import time_ns
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clicktide import schemas
from clicktide.storage import files
from clicktide.streaming.batches import read_output, state_folder
from clicktide.streaming.runtime import StreamJob, await_termination

# 2025-03-17 00:00 UTC, aligned to minute, hour and day boundaries.
T0 = 1_742_169_600_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("ms", "UTC"),
}


class Event(NamedTuple):
    user: str | None
    time: int
    type: str | None = "click"
    page: str | None = "home"
    id: str | None = "1"

    def payload(self) -> str:
        field_names = ("userId", "eventId", "eventType", "pageId", "timestamp")
        message = dict(zip(field_names, self.fields()))
        return json.dumps(message, separators=(",", ":"), ensure_ascii=False)

    def fields(self) -> tuple:
        return self.user, self.id, self.type, self.page, self.time


def table(schema: str, values: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Timestamps are in epoch milliseconds."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in values], arrow_schema
    )


def create_df(
    spark: SparkSession, schema: str, values: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(table(schema, values))


def archive(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    """Build an archive DataFrame, using each event's index as its ``arrival_seq``."""
    archive_rows = [(seq, *event.fields(), T0) for seq, event in enumerate(events)]
    return create_df(spark, schemas.ARCHIVE_SCHEMA, archive_rows)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first, optionally selecting only ``columns``."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and row multisets, rounding floats to nine decimals."""

    def count_rows(arrow_table: pa.Table) -> Counter:
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value
                for value in row.values()
            )
            for row in arrow_table.to_pylist()
        )

    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names, actual.schema
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    actual_rows = count_rows(actual)
    expected_rows = count_rows(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:5]}, missing: {list(expected_rows - actual_rows)[:5]}"


class StreamHarness:
    """Runs a streaming job against a file-backed topic that tests append to one file at a time."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark, self.folder = spark, folder
        self.topic = folder / "activity_topic.parquet"
        self.topic.mkdir()
        self.job = StreamJob(
            str(self.topic), str(folder / "out"), str(folder / "state"), None
        )
        self._next_seq, self._opened_ns = 0, time_ns()

    def deliver(
        self, *records: Event | str | None, received_ms: int = T0, partition: int = 0
    ) -> None:
        """Append one file of events or raw payloads; ``arrival_seq`` counts from 0 across files."""
        payloads = [
            record.payload() if isinstance(record, Event) else record
            for record in records
        ]
        indexed_payloads = enumerate(payloads, start=self._next_seq)
        values = [
            (seq, partition, None, payload, received_ms)
            for seq, payload in indexed_payloads
        ]
        self.deliver_table(table(schemas.TOPIC_SCHEMA, reversed(values)))

    def deliver_table(self, records: pa.Table) -> None:
        path = self.topic / f"{self._next_seq:08d}.parquet"
        pq.write_table(records, path)
        # The file source orders files by mtime in milliseconds, so each mtime must be unique.
        os.utime(path, ns=(0, self._opened_ns + self._next_seq * 10**6))
        self._next_seq += records.num_rows

    def run(self, start_job, **kwargs):
        """Start the job from its checkpoint, process available data and return the stopped query."""
        query = start_job(self.spark, self.job, **kwargs)
        await_termination(query)
        return query

    def lose_last_commit(self) -> None:
        """Delete the last commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.job.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def output(self) -> DataFrame:
        return read_output(self.spark, self.job.output)

    def carried(self, name: str, batch_id: int) -> DataFrame:
        """Read the state that the given micro-batch persisted for the next one."""
        folder = state_folder(self.job, name, batch_id)
        return self.spark.read.parquet(*files.list_completed(self.spark, folder))


def mark_incomplete(folder: str | Path) -> None:
    """Delete the folder's completion marker to simulate a crash just before the write committed."""
    (marker,) = Path(folder).glob(f"*/{files.COMPLETE_MARKER}")
    marker.unlink()
