"""Run named queries, stream jobs, backfills, publishing, replays and recovery."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from clicktide import schemas
from clicktide.jobs import backfill, history, publish, recovery
from clicktide.plans.catalog import QUERIES
from clicktide.session import get_or_create_session
from clicktide.settings import BurstRule
from clicktide.sources.topics import open_topic
from clicktide.streaming.batches import read_output
from clicktide.streaming.catalog import STREAM_JOBS
from clicktide.streaming.message_log import CORE_JOBS, start_core_jobs
from clicktide.streaming.runtime import StreamJob, await_termination

BACKFILL_JOBS = {
    "events": backfill.merge_events,
    "window-counts": backfill.upsert_window_counts,
    "sessions": backfill.repair_sessions,
}

# Job parameters with these names are input tables, passed on the command line as paths.
TABLE_SCHEMAS = {
    "archive": schemas.ARCHIVE_SCHEMA,
    "events": schemas.ARCHIVE_SCHEMA,
    "history": schemas.ARCHIVE_SCHEMA,
    "uploads": schemas.BACKFILL_SCHEMA,
    "pages": schemas.SITE_PAGES_SCHEMA,
}

_PREVIEW_WIDTH = 100
_TOPIC_HELP = "kafka://HOST:PORT[/TOPIC], or a Parquet file or folder of topic records"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clicktide").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<34} {summary(query)}")
    else:
        options.run(get_or_create_session(dict(options.conf)), options)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, deriving each job's options from its function signature."""
    parser = argparse.ArgumentParser(prog="clicktide", description=__doc__)
    _add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    query_parser = subparsers.add_parser(
        "query", help="run a named query over a data folder"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with one Parquet table per input"
    )
    query_parser.add_argument(
        "--output", help="new Parquet folder for the result; else a preview prints"
    )
    query_parser.set_defaults(run=_run_query)

    stream_parser = subparsers.add_parser(
        "stream", help="start a stream job, or resume it"
    )
    stream_subparsers = stream_parser.add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    core_parser = _add_job_command(
        stream_subparsers, "core", start_core_jobs, _run_core_jobs
    )
    core_parser.add_argument(
        "--jobs", nargs="+", choices=CORE_JOBS, default=list(CORE_JOBS)
    )
    _add_stream_options(core_parser)
    for name, start_job in STREAM_JOBS.items():
        _add_stream_options(
            _add_job_command(stream_subparsers, name, start_job, _run_stream)
        )

    show_parser = subparsers.add_parser(
        "show", help="print rows that a stream job has appended"
    )
    show_parser.add_argument("folder", help="the job's output or quarantine folder")
    _add_int_option(show_parser, "rows", 20)
    show_parser.set_defaults(run=_run_show)

    backfill_parser = subparsers.add_parser(
        "backfill", help="apply late uploads to a stored table"
    )
    backfill_subparsers = backfill_parser.add_subparsers(
        dest="table", required=True, metavar="TABLE"
    )
    for name, backfill_job in BACKFILL_JOBS.items():
        table_parser = _add_job_command(
            backfill_subparsers, name, backfill_job, _run_backfill
        )
        table_parser.add_argument(
            "--output", required=True, help="folder in which the table is kept"
        )

    publish_parser = _add_job_command(
        subparsers, "publish", publish.publish_events, _run_publish
    )
    publish_stream_parser = subparsers.add_parser(
        "publish-stream", help=summary(publish.start_publishing)
    )
    publish_stream_parser.add_argument(
        "--source", required=True, help="folder in which event files arrive"
    )
    publish_stream_parser.set_defaults(run=_run_stream_publish)
    _add_checkpoint_and_trigger_options(publish_stream_parser)
    for subparser in (publish_parser, publish_stream_parser):
        subparser.add_argument("--target", required=True, help=_TOPIC_HELP)
        _add_key_value_option(
            subparser, "--option", "an option for Spark's Kafka or Parquet writer"
        )

    replay_parser = _add_job_command(
        subparsers, "replay", history.replay_history, _run_replay
    )
    for name in ("topic", "output", "checkpoint"):
        replay_parser.add_argument(
            _to_flag(name), required=True, help=f"folder for the {name}"
        )

    recover_parser = _add_job_command(
        subparsers, "recover", recovery.recover_landed, _run_recovery
    )
    recover_parser.add_argument(
        "--landed", required=True, help="output folder of the landing job"
    )
    recover_parser.add_argument(
        "--output", required=True, help="folder in which the tables are kept"
    )
    return parser


def summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _add_job_command(
    subparsers, name: str, job_func: Callable, handler: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand with options for the job's table, integer and burst rule parameters."""
    parser = subparsers.add_parser(
        name, help=summary(job_func), description=inspect.getdoc(job_func)
    )
    parser.set_defaults(run=handler, function=job_func)
    for parameter in inspect.signature(job_func).parameters.values():
        default = parameter.default
        if parameter.name in TABLE_SCHEMAS:
            required = default is parameter.empty
            parser.add_argument(
                _to_flag(parameter.name), required=required, help="Parquet table"
            )
        elif isinstance(default, BurstRule):
            for field, value in vars(default).items():
                _add_int_option(parser, field, value)
        elif isinstance(default, int | tuple):
            _add_int_option(parser, parameter.name, default)
    return parser


def _add_int_option(
    parser: argparse.ArgumentParser, name: str, default: int | tuple
) -> None:
    nargs = "+" if isinstance(default, tuple) else None
    parser.add_argument(
        _to_flag(name),
        type=int,
        nargs=nargs,
        default=default,
        metavar="N",
        help=f"default {default}",
    )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_job_parameters(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Convert the options added by :func:`_add_job_command` to keyword arguments for the job."""
    option_values, job_kwargs = vars(options), {}
    for name, parameter in inspect.signature(options.function).parameters.items():
        if name in TABLE_SCHEMAS and option_values[name]:
            job_kwargs[name] = spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                option_values[name]
            )
        elif isinstance(parameter.default, BurstRule):
            job_kwargs[name] = BurstRule(
                **{field: option_values[field] for field in vars(parameter.default)}
            )
        elif isinstance(parameter.default, int | tuple):
            job_kwargs[name] = option_values[name]
    return job_kwargs


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help=_TOPIC_HELP)
    _add_key_value_option(
        parser, "--option", "an option for Spark's Kafka or file source"
    )
    parser.add_argument("--output", required=True, help="folder for the job's rows")
    parser.add_argument(
        "--strict", action="store_true", help="fail at a malformed record"
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="tasks that share a new job's state",
    )
    _add_checkpoint_and_trigger_options(parser)


def _add_checkpoint_and_trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder for its position and state"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--once", action="store_true", help="catch up on the topic, then stop"
    )
    trigger_group.add_argument(
        "--trigger-ms",
        type=int,
        default=StreamJob.trigger_ms,
        metavar="N",
        help="time between micro-batches and checkpoints; default %(default)s",
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _build_stream_job(options: argparse.Namespace) -> StreamJob:
    source = open_topic(options.source, dict(options.option))
    job_settings = (_get_trigger_ms(options), options.strict, options.state_partitions)
    return StreamJob(source, options.output, options.checkpoint, *job_settings)


def _get_trigger_ms(options: argparse.Namespace) -> int | None:
    return None if options.once else options.trigger_ms


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=_PREVIEW_WIDTH)


def _run_core_jobs(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = _get_job_parameters(spark, options)
    await_termination(
        *start_core_jobs(
            spark, _build_stream_job(options), options.jobs, **job_kwargs
        ).values()
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    await_termination(
        options.function(
            spark, _build_stream_job(options), **_get_job_parameters(spark, options)
        )
    )


def _run_show(spark: SparkSession, options: argparse.Namespace) -> None:
    read_output(spark, options.folder).show(options.rows, truncate=_PREVIEW_WIDTH)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    options.function(folder=options.output, **_get_job_parameters(spark, options))


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    target = open_topic(options.target, dict(options.option))
    options.function(target=target, **_get_job_parameters(spark, options))


def _run_stream_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    target = open_topic(options.target, dict(options.option))
    trigger_ms = _get_trigger_ms(options)
    await_termination(
        publish.start_publishing(
            spark, options.source, target, options.checkpoint, trigger_ms
        )
    )


def _run_replay(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = {name: vars(options)[name] for name in ("topic", "output", "checkpoint")}
    options.function(**paths, **_get_job_parameters(spark, options))


def _run_recovery(spark: SparkSession, options: argparse.Namespace) -> None:
    options.function(spark, options.landed, options.output)
