"""Tests comparing the four core streaming jobs with record-at-a-time reference implementations.

The invalid payloads are synthetic.
"""

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clicktide import schemas
from clicktide.plans.core_jobs_sql import ALL_JOBS_MESSAGE_LOG
from clicktide.settings import BurstRule
from clicktide.sources.topics import BrokerDump, FolderTopic
from clicktide.streaming import message_log
from clicktide.streaming.batches import (
    batch_folder,
    read_for_batches,
    read_output,
    start_micro_batches,
    with_stateful_results,
)
from clicktide.streaming.running_counts import start_offset_count, start_running_count
from clicktide.streaming.runtime import get_rejected_counts, await_termination
from clicktide.streaming.timeouts import start_session_timers
from clicktide.streaming.window_counts import start_burst_alerts, start_window_count
from tests.awkward_tables import generate_edge_case_arrivals
from tests.support import (
    T0,
    Event,
    StreamHarness,
    assert_same_rows,
    rows,
    run_sql,
    table,
    mark_incomplete,
)

EVENTS = [
    event
    for _, event in generate_edge_case_arrivals(random.Random(2))
    if event.user is not None
]


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def run_with_restarts(rig: StreamHarness, start_job, **job_kwargs):
    """Process the events in three runs, simulating a crash after a write and then one mid-write."""
    for batch_id, batch_events in enumerate(
        [EVENTS[:500], EVENTS[500:900], EVENTS[900:]]
    ):
        rig.deliver(*batch_events)
        rig.run(start_job, **job_kwargs)
        if batch_id < 2:
            rig.lose_last_commit()
        if batch_id == 1:
            mark_incomplete(batch_folder(rig.job.output, batch_id))
    return rig.output()


def reference_closed_window_counts(
    window_ms: int, slide_ms: int, delay_ms: int, only=None
) -> list[tuple]:
    counts, watermark = Counter(), float("-inf")
    for event in EVENTS:
        for start in range(
            event.time // slide_ms * slide_ms, event.time - window_ms, -slide_ms
        ):
            if start + window_ms > watermark and only in (None, event.type):
                counts[event.user, start, start + window_ms] += 1
        watermark = max(watermark, event.time - delay_ms)
    return sorted(
        (*window, count) for window, count in counts.items() if window[2] <= watermark
    )


def test_running_counts_survive_restarts(rig):
    totals, expected = Counter(), []
    for seq, (user, *_) in enumerate(EVENTS):
        totals[user] += 1
        expected.append(
            (seq, user, totals[user], f"User: {user}, Event Count: {totals[user]}")
        )

    assert rows(run_with_restarts(rig, start_running_count)) == expected


def test_window_counts_survive_restarts(rig):
    actual = run_with_restarts(
        rig, start_window_count, window_ms=20_000, delay_ms=3_000
    )

    assert rows(actual) == [
        (
            user,
            start,
            end,
            count,
            f"User: {user}, Count: {count}, Window: {start} - {end}",
        )
        for user, start, end, count in reference_closed_window_counts(
            20_000, 20_000, 3_000
        )
    ]


def test_burst_alerts_survive_restarts(rig):
    rule = BurstRule(window_ms=20_000, slide_ms=2_500, threshold=4)
    actual = run_with_restarts(rig, start_burst_alerts, rule=rule, delay_ms=1_000)

    assert rows(actual) == [
        (
            user,
            start,
            end,
            count,
            f"User {user} has clicked {count} times in the last 20 seconds.",
        )
        for user, start, end, count in reference_closed_window_counts(
            20_000, 2_500, 1_000, only="click"
        )
        if count > 4
    ]


def test_session_timers_survive_restarts(rig):
    expected, pending_timers, max_event_time = [], {}, float("-inf")
    for seq, event in enumerate(EVENTS):
        expected.append((seq, "received", event.user, event.time))
        pending_timers[event.user] = (seq, "timeout", event.user, event.time + 20_000)
        max_event_time = max(max_event_time, event.time)
        expired_users = [
            user
            for user, timer in pending_timers.items()
            if max_event_time > timer[3] + 2_000
        ]
        expected += map(pending_timers.pop, expired_users)

    actual = run_with_restarts(rig, start_session_timers, gap_ms=20_000, delay_ms=2_000)
    assert rows(actual.drop("message")) == sorted(expected)


def test_user_state_is_evicted_when_timer_fires(rig):
    rig.deliver(Event("gone", 1_000), Event("here", 36_001))
    rig.run(start_session_timers)

    assert rows(rig.output(), "message") == [
        ("Received event for user:gone at timestamp: 1000",),
        ("Received event for user:here at timestamp: 36001",),
        ("Session timed out for user:gone at timestamp: 31000",),
    ]
    assert rows(rig.carried("timers", 0), "user_id") == [("here",)]


def test_stalled_partition_delays_windows_without_dropping_events(rig):
    rig.deliver(Event("fast", 1_000), Event("fast", 200_000), partition=0)
    rig.run(start_window_count, wait_for_partitions=[0, 1])
    assert rows(rig.output()) == []

    rig.deliver(
        Event("slow", 2_000), Event("slow", 65_000), Event("slow", 3_000), partition=1
    )
    rig.run(start_window_count, wait_for_partitions=[0, 1])
    assert rows(rig.output().drop("message")) == [
        ("fast", 0, 60_000, 1),
        ("slow", 0, 60_000, 1),
    ]


def test_stalled_partition_causes_no_false_timeout(rig):
    rig.deliver(Event("slow", 1_000), partition=1)
    rig.deliver(Event("gone", 1_000), Event("fast", 200_000), partition=0)
    rig.run(start_session_timers, wait_for_partitions=[0, 1])
    rig.deliver(Event("slow", 20_000), Event("slow", 40_000), partition=1)
    rig.run(start_session_timers, wait_for_partitions=[0, 1])

    assert rows(rig.output().where("kind = 'timeout'"), "user_id", "time_ms") == [
        ("gone", 31_000)
    ]


def test_invalid_records_are_quarantined_without_advancing_watermark(rig):
    future_payload = Event(None, 10**9).payload()
    rig.deliver(future_payload, '{"timestamp":1000000000,"x":1}')
    query = rig.run(start_window_count)
    rig.deliver(Event("u", 1_000), Event("u", 65_000))
    rig.run(start_window_count)

    assert rows(rig.output(), "window_start_ms", "event_count") == [(0, 1)]
    assert get_rejected_counts(query) == {"no_user": 1, "unknown_field": 1}
    quarantined = rows(read_output(rig.spark, rig.job.quarantine), "reason", "payload")
    assert quarantined[0] == ("no_user", future_payload)


@pytest.mark.parametrize("start_job", [start_burst_alerts, start_session_timers])
def test_strict_mode_fails_on_malformed_record(rig, start_job):
    rig.job = replace(rig.job, strict=True)
    rig.deliver(Event("u", 1_000), "not json")

    with pytest.raises(
        StreamingQueryException, match="arrival_seq 1 of partition 0: not json"
    ):
        rig.run(start_job)
    assert not list(Path(rig.job.output).rglob("*.parquet"))


def test_jobs_handle_int64_boundary_timestamps(rig):
    rig.deliver(Event("past", -(2**63)), Event("u", 1_000), Event("future", 2**63 - 1))
    await_termination(*message_log.start_core_jobs(rig.spark, rig.job).values())

    messages = {
        message for _, message in rows(message_log.read_log(rig.spark, rig.job.output))
    }
    assert "User: u, Count: 1, Window: 0 - 60000" in messages
    assert "Session timed out for user:u at timestamp: 31000" in messages


def test_state_is_retained_for_last_two_batches_only(rig):
    rig.job = replace(
        rig.job, source=FolderTopic(str(rig.topic), {"maxFilesPerTrigger": "1"})
    )
    for _ in range(4):
        rig.deliver(Event("u", 1_000))
    rig.run(start_window_count)

    retained_batches = {
        path.name for path in Path(rig.job.checkpoint, "carried").glob("*/batch_id=*")
    }
    assert retained_batches == {"batch_id=2", "batch_id=3"}


def test_output_of_another_checkpoint_is_never_overwritten(rig):
    rig.deliver(Event("u", 1_000))
    rig.run(start_running_count)
    rig.job = replace(rig.job, checkpoint=str(rig.folder / "new"))

    with pytest.raises(ValueError, match="knows nothing about"):
        rig.run(start_running_count)


@pytest.fixture
def broker(rig):
    """Use a broker dump source and return a sender for ``(partition, offset, timestamp, event)`` records."""
    dump_dir = rig.folder / "broker"
    dump_dir.mkdir()
    rig.job = replace(rig.job, source=BrokerDump(str(dump_dir)))

    def send(records: list[tuple]) -> None:
        values = [
            (None, event.payload().encode(), *metadata)
            for *metadata, event in reversed(records)
        ]
        pq.write_table(
            table(schemas.BROKER_SCHEMA, values),
            dump_dir / f"{len(list(dump_dir.iterdir()))}",
        )

    return send


def test_records_are_ordered_by_offset_despite_decreasing_timestamps(rig, broker):
    records = [
        (3, offset, T0 - offset // 2, event) for offset, event in enumerate(EVENTS)
    ]
    for batch_records in (records[:700], records[700:]):
        broker(batch_records)
        await_termination(*message_log.start_core_jobs(rig.spark, rig.job).values())

    rig.deliver(*EVENTS)
    message_counts = message_log.count_log_messages(rig.spark, rig.job.output)
    assert_same_rows(message_counts, run_sql(rig.folder, ALL_JOBS_MESSAGE_LOG))


def test_broker_partitions_are_interleaved_by_timestamp(rig, broker):
    ordered_metadata = [(1, 900, 10), (0, 0, 20), (1, 901, 30), (1, 902, 5), (0, 1, 40)]
    broker([(*metadata, Event("u", 1)) for metadata in ordered_metadata])
    rig.run(start_offset_count)
    broker([(1, 903, 0, Event("u", 1))])
    rig.run(start_offset_count)

    actual = rows(rig.output(), "arrival_order", "event_count", "record_offset")
    assert actual == [
        (n, n, offset) for n, offset in enumerate([900, 0, 901, 902, 1, 903], 1)
    ]


@pytest.mark.parametrize("start_job", message_log.CORE_JOBS.values())
def test_job_fails_on_out_of_order_file(rig, start_job):
    def deliver(seq: int, partition: int) -> None:
        rig.deliver_table(
            table(
                schemas.TOPIC_SCHEMA,
                [(seq, partition, None, Event("u", 1).payload(), T0)],
            )
        )

    deliver(50, partition=0)
    rig.run(start_job)
    deliver(30, partition=1)
    deliver(40, partition=0)

    with pytest.raises(
        StreamingQueryException, match="partition 0 delivered arrival_seq 40 after 50"
    ):
        rig.run(start_job)


def test_running_count_reads_input_once_and_uses_configured_state_partitions(rig):
    rig.job = replace(rig.job, state_partitions=2)
    rig.deliver(*EVENTS[:20], "not json")
    (progress,) = rig.run(start_running_count).recentProgress

    assert progress.numInputRows == 21
    assert progress.stateOperators[0].numShufflePartitions == 2
    assert rig.spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_batch_is_not_committed_when_write_fails(rig):
    def start_job(spark, job, column: str):
        records = read_for_batches(spark, job, ["user_id"])
        return start_micro_batches(
            records, job, lambda batch: batch.emit(batch.events.selectExpr(column))
        )

    rig.deliver(Event("u", 1_000))
    with pytest.raises(StreamingQueryException, match="disk full"):
        rig.run(start_job, column="string(raise_error('disk full')) AS user_id")
    rig.run(start_job, column="user_id")

    assert rows(rig.output()) == [("u",)]


def test_incomplete_batch_is_skipped_and_empty_batch_creates_no_directory(rig):
    for time in (1_000, 2_000, 65_000, 125_000):
        rig.deliver(Event("u", time))
        rig.run(start_window_count)
    mark_incomplete(batch_folder(rig.job.output, 3))

    assert not Path(batch_folder(rig.job.output, 1)).exists()
    assert rows(rig.output(), "window_start_ms", "event_count") == [(0, 2)]


def test_jobs_sharing_a_log_track_offsets_independently(rig):
    def run_jobs(*job_names: str) -> None:
        await_termination(
            *message_log.start_core_jobs(rig.spark, rig.job, job_names).values()
        )

    rig.deliver(Event("u", 1_000))
    run_jobs("running_count_job")
    rig.deliver(Event("u", 65_000))
    run_jobs("running_count_job", "minute_count_job")

    assert rows(message_log.read_log(rig.spark, rig.job.output)) == [
        ("minute_count_job", "User: u, Count: 1, Window: 0 - 60000"),
        ("running_count_job", "User: u, Event Count: 1"),
        ("running_count_job", "User: u, Event Count: 2"),
    ]


def test_stateful_batch_uses_fewer_tasks_than_state_partitions(rig):
    captured_batches = []

    def capture_batch(batch):
        captured_batches.append(
            (batch.events.rdd.getNumPartitions(), rows(batch.results))
        )

    def start_job(spark, job):
        job = replace(job, state_partitions=12)
        records = read_for_batches(spark, job, ["user_id"])
        has_user_id = records["user_id"].isNotNull()
        combined = with_stateful_results(
            records, job, lambda events: events.groupBy("user_id").count(), has_user_id
        )
        return start_micro_batches(combined, job, capture_batch, output_mode="update")

    rig.deliver(Event("u", 1), Event("u", 2))
    rig.run(start_job)

    ((num_partitions, totals),) = captured_batches
    assert totals == [("u", 2)]
    assert num_partitions <= 4
    assert not list(Path(rig.job.checkpoint).glob("in_progress/*"))


@pytest.mark.parametrize(("far", "is_sorted_again"), [(900, False), (2**45, True)])
def test_arrival_order_is_preserved_when_numbering_is_disabled(
    rig, broker, far, is_sorted_again
):
    ordered_metadata = [
        (1, far, 10),
        (0, 0, 30),
        (2, 0, 30),
        (1, far + 1, 30),
        (1, far + 2, 5),
        (0, 1, T0),
    ]
    captured_rows = []

    def capture_batch(batch):
        captured_rows.extend(rows(batch.events, "arrival_seq", "user_id"))

    def start_job(spark, job):
        records = read_for_batches(spark, job, ["user_id"])
        return start_micro_batches(
            records, job, capture_batch, in_order=True, numbered=False
        )

    broker(
        [
            (*metadata, Event(str(index), 1))
            for index, metadata in enumerate(ordered_metadata)
        ]
    )
    rig.run(start_job)

    arrival_seqs, users = zip(*sorted(captured_rows))
    assert users == tuple("012345")
    assert len(set(arrival_seqs)) == 6
    assert (arrival_seqs == (1, 2, 3, 4, 5, 6)) == is_sorted_again
