from pathlib import Path

import pytest

from clicktide import cli
from clicktide.jobs.history import summarize_users
from clicktide.plans import counts_sql
from clicktide.plans.catalog import QUERIES
from clicktide.sources import tables
from clicktide.sources.topics import FolderTopic
from clicktide.storage.keyed_table import KeyedTable
from clicktide.streaming.catalog import STREAM_JOBS
from clicktide.streaming.message_log import read_log
from tests.support import Event, StreamHarness, archive, assert_same_rows, rows, run_sql


def build_path_args(harness: StreamHarness) -> list[str]:
    job = harness.job
    return [
        "--source",
        job.source,
        "--output",
        job.output,
        "--checkpoint",
        job.checkpoint,
    ]


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])

    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_readme_documents_every_query():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()

    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize("name", ["core", *STREAM_JOBS])
def test_stream_job_help_lists_options(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["stream", name, "--help"])

    assert "--checkpoint" in capsys.readouterr().out


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "clicks")
    cli.main(["query", "click_events", "--data", awkward_dir, "--output", output])

    assert_same_rows(
        spark.read.parquet(output), run_sql(awkward_dir, counts_sql.CLICK_EVENTS)
    )


def test_stream_job_builds_burst_rule_from_options(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    harness.deliver(Event("u", 100), Event("u", 200), Event("u", 1_500))
    rule_args = [
        "--window-ms",
        "1500",
        "--slide-ms",
        "1500",
        "--threshold",
        "1",
        "--delay-ms",
        "0",
    ]
    cli.main(
        ["stream", "burst-alerts", "--once", *rule_args, *build_path_args(harness)]
    )

    messages = rows(harness.output(), "message")
    assert messages == [("User u has clicked 2 times in the last 1.5 seconds.",)]


def test_selected_core_job_processes_published_archive(spark, awkward_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    source = tables.table_path(awkward_dir, "activity_archive")
    cli.main(["publish", "--events", source, "--target", harness.job.source])
    cli.main(
        [
            "stream",
            "core",
            "--jobs",
            "running_count_job",
            "--once",
            *build_path_args(harness),
        ]
    )

    message_counts = read_log(spark, harness.job.output).groupBy("job_name").count()
    assert rows(message_counts) == [
        ("running_count_job", tables.read_user_events(spark, awkward_dir).count())
    ]


def test_backfill_builds_and_updates_table(spark, awkward_dir, tmp_path):
    archive_args = ["--archive", tables.table_path(awkward_dir, "activity_archive")]
    upload_args = ["--uploads", tables.table_path(awkward_dir, "activity_backfill")]
    cli.main(
        [
            "backfill",
            "window-counts",
            *archive_args,
            *upload_args,
            "--output",
            str(tmp_path),
        ]
    )

    table = KeyedTable(
        spark, str(tmp_path / "window_counts"), ["user_id", "window_start_ms"]
    )
    assert table.read().where("added_count > 0").count() > 0


def test_stream_core_forwards_options_to_jobs(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    harness.deliver(Event("fast", 9_000), partition=0)
    harness.deliver(Event("slow", 100), Event("slow", 1_000), partition=1)
    options = [
        "--wait-for-partitions",
        "0",
        "1",
        "--count-window-ms",
        "1000",
        "--delay-ms",
        "0",
    ]
    cli.main(
        [
            "stream",
            "core",
            "--jobs",
            "minute_count_job",
            "--once",
            *options,
            *build_path_args(harness),
        ]
    )

    messages = rows(read_log(spark, harness.job.output), "message")
    assert messages == [("User: slow, Count: 1, Window: 0 - 1000",)]


def test_replay_is_idempotent(spark, tmp_path):
    archive(spark, [Event("u", 1_000), Event("u", 65_000)]).write.parquet(
        str(tmp_path / "archive")
    )
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("archive", "topic", "output", "checkpoint")
    ]
    for _ in range(2):
        cli.main(["replay", *path_args, "--batches", "1"])

    assert rows(summarize_users(spark, str(tmp_path / "output"))) == [
        ("u", 2, 1, 1, 0, 0)
    ]


def test_publish_stream_writes_events_to_topic(spark, tmp_path):
    archive(spark, [Event("u", 1_000)]).write.parquet(str(tmp_path / "source"))
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("source", "target", "checkpoint")
    ]
    cli.main(["publish-stream", "--once", *path_args])

    assert rows(FolderTopic(str(tmp_path / "target")).read(spark), "message_key") == [
        ("u",)
    ]
