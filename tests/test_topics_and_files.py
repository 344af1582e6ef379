"""Test publishing and export. No broker is contacted; the addresses are placeholders."""

import json
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clicktide import schemas
from clicktide.jobs.publish import (
    publish_events,
    read_published_messages,
    start_publishing,
    to_topic_records,
)
from clicktide.plans.ingest import publish_events_job
from clicktide.sources import json_lines, tables, topics
from clicktide.storage import ordered_files
from clicktide.streaming.running_counts import start_running_count
from clicktide.streaming.runtime import (
    start_append_stream,
    with_default_conf,
    await_termination,
)
from tests.support import T0, Event, StreamHarness, archive, create_df, rows, table


def test_published_messages_round_trip_to_archive(spark, awkward_dir, tmp_path):
    messages = publish_events_job(spark, awkward_dir, str(tmp_path)).collect()

    parsed = [(row.arrival_seq, *json.loads(row.payload).values()) for row in messages]
    assert sorted(parsed) == rows(
        tables.archive(spark, awkward_dir).drop("received_at")
    )
    assert [row.message_key for row in messages] == [event[1] for event in parsed]

    key_partitions = {(row.message_key, row.topic_partition) for row in messages}
    keys = [key for key, _ in key_partitions if key is not None]
    assert len(keys) == len(set(keys))
    assert {partition for _, partition in key_partitions} <= set(range(12))


def test_published_files_become_visible_in_arrival_order(spark, awkward_dir, tmp_path):
    with with_default_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        topic = topics.FolderTopic(str(tmp_path), {"maxRecordsPerFile": "100"})
        publish_events(tables.archive(spark, awkward_dir), topic)

    paths_by_mtime = {
        path.stat().st_mtime_ns // 10**6: path for path in tmp_path.glob("*.parquet")
    }
    seq_columns = [
        pq.read_table(path)["arrival_seq"] for _, path in sorted(paths_by_mtime.items())
    ]
    stream_order = [(seq,) for column in seq_columns for seq in column.to_pylist()]
    assert stream_order == rows(tables.archive(spark, awkward_dir), "arrival_seq")


def test_interrupted_delivery_resumes_without_duplicates(spark, tmp_path, monkeypatch):
    events = archive(spark, [Event("u", n) for n in range(9)])
    topic = topics.FolderTopic(str(tmp_path), {"maxRecordsPerFile": "2"})
    original_release = ordered_files.release
    with monkeypatch.context() as patch:
        patch.setattr(
            ordered_files,
            "release",
            lambda spark, files, target_dir: original_release(
                spark, files[:2], target_dir
            ),
        )
        publish_events(events, topic, delivery="first")
    assert topic.read(spark).count() == 4
    for _ in range(2):
        publish_events(events, topic, delivery="first")

    received = rows(read_published_messages(spark, topic), "key_position", "payload")
    assert received == [(n + 1, Event("u", n).payload()) for n in range(9)]


def test_stream_is_published_exactly_once_across_crashes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    topic = topics.FolderTopic(str(tmp_path / "published"))
    for seq, user in enumerate(["u", None, "u"]):
        harness.deliver_table(
            table(schemas.ARCHIVE_SCHEMA, [(seq, *Event(user, 9 - seq).fields(), T0)])
        )
        await_termination(
            start_publishing(
                spark, harness.job.source, topic, harness.job.checkpoint, None
            )
        )
        harness.lose_last_commit()

    assert rows(read_published_messages(spark, topic)) == [
        (None, None, Event(None, 8).payload()),
        ("u", 1, Event("u", 9).payload()),
        ("u", 2, Event("u", 7).payload()),
    ]


def test_streaming_job_can_replay_published_history(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    publish_events(
        archive(spark, [Event("u", 1), Event(None, 2), Event("u", 3)]),
        harness.job.source,
    )
    harness.run(start_running_count)

    assert rows(harness.output(), "arrival_seq", "event_count") == [(0, 1), (2, 2)]


def test_open_topic_resolves_kafka_and_folder_uris():
    assert topics.open_topic("kafka://a:1,b:2/taps") == topics.KafkaTopic(
        "a:1,b:2", "taps"
    )
    assert topics.open_topic("kafka://a:1").name == "user-activity"
    assert topics.open_topic("hdfs:///topic") == topics.FolderTopic("hdfs:///topic")


def test_kafka_reader_starts_at_earliest_offset_without_shared_consumer_group():
    options = topics.KafkaTopic("broker:9092").reader_options(tasks=4)

    assert options["startingOffsets"] == "earliest"
    assert options["subscribe"] == "user-activity"
    assert "kafka.group.id" not in options
    assert "maxOffsetsPerTrigger" not in options


def test_kafka_writer_has_durable_defaults_and_allows_overrides():
    defaults = topics.KafkaTopic("broker:9092").writer_options()
    overridden = topics.open_topic(
        "kafka://broker:9092", {"kafka.acks": "1"}
    ).writer_options()

    option_names = ("kafka.acks", "kafka.retries", "kafka.compression.type")
    assert [defaults[name] for name in option_names] == ["all", "3", "snappy"]
    assert overridden == {**defaults, "kafka.acks": "1"}


def test_broker_batches_preserve_per_key_order_and_scan_only_their_own_records(spark):
    events = archive(
        spark, [Event(f"user{n % 5}" if n % 7 else None, n) for n in range(90)]
    )
    batches = list(
        topics.to_broker_batches(
            to_topic_records(events.orderBy(F.rand(0))), wave_size=30
        )
    )

    times_by_key = {}
    for batch in batches:
        assert batch.columns == ["key", "value"]
        assert spark.read.parquet(*batch.inputFiles()).count() == 30
        for row in batch.collect():
            times_by_key.setdefault(row.key, []).append(
                json.loads(row.value)["timestamp"]
            )
    assert all(
        times == sorted(times) for key, times in times_by_key.items() if key is not None
    )
    assert sorted(time for times in times_by_key.values() for time in times) == list(
        range(90)
    )


def test_reexport_replaces_only_matching_date_partition(spark, tmp_path):
    def export(**received_ms_by_user: int) -> None:
        records = [
            (0, *Event(user, 1).fields(), time)
            for user, time in received_ms_by_user.items()
        ]
        json_lines.export_json_lines(
            create_df(spark, schemas.ARCHIVE_SCHEMA, records), str(tmp_path)
        )

    export(kept=T0 - 1, replaced=T0)
    export(new=T0)

    actual = rows(
        json_lines.read_json_lines(spark, str(tmp_path)), "export_date", "user_id"
    )
    assert actual == [(date(2025, 3, 16), "kept"), (date(2025, 3, 17), "new")]


def test_export_preserves_old_files_and_is_visible_only_after_commit(spark, tmp_path):
    def export(user: str) -> None:
        json_lines.export_json_lines(archive(spark, [Event(user, 1)]), str(tmp_path))

    def read_user_ids() -> list[tuple]:
        return rows(json_lines.read_json_lines(spark, str(tmp_path)), "user_id")

    export("first")
    first_snapshot = json_lines.read_json_lines(spark, str(tmp_path))
    export("interrupted")
    (tmp_path / "_finished" / "1").unlink()
    assert read_user_ids() == [("first",)]

    export("last")
    assert read_user_ids() == [("last",)]
    assert rows(first_snapshot, "user_id") == [("first",)]


def test_exported_folders_can_be_read_as_a_stream(spark, tmp_path):
    events = [Event("u", 1, None, "two\nlines"), Event("", 2)]
    export_dir = str(tmp_path / "export")
    json_lines.export_json_lines(archive(spark, [Event("replaced", 1)]), export_dir)
    json_lines.export_json_lines(archive(spark, events), export_dir)
    harness = StreamHarness(spark, tmp_path)
    await_termination(
        start_append_stream(
            json_lines.read_json_lines(spark, export_dir, streaming=True), harness.job
        )
    )

    assert set(rows(harness.output(), *schemas.EVENT_FIELDS)) == {
        event.fields() for event in events
    }
