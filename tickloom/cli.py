"""Run a query over exported tables, or a streaming job over a feed."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from tickloom import plans
from tickloom.session import build_session
from tickloom.sources.feeds import Feed, FileFeed, KafkaFeed, StartingOffsets
from tickloom.streaming import (
    drawdown,
    followers,
    ingest,
    logs,
    prices,
    replicas,
    revisions,
)
from tickloom.streaming.batches import ALL_ROWS
from tickloom.streaming.jobs import NO_TRIGGER_DELAY, SingleQueryJob, StreamJob

JOBS: dict[str, type[StreamJob]] = {
    "ingest": ingest.TickIngest,
    "live-views": ingest.LivePriceViews,
    "retention": ingest.TickRetention,
    "takeover": followers.ConsumerGroupTakeover,
    "replay": followers.ConsumerGroupReplay,
    "tail": followers.TailConsumer,
    "change-log": logs.ChangeLog,
    "row-images": logs.RowImages,
    "quarantine": logs.Quarantine,
    "feed-health": logs.FeedHealth,
    "hourly-candles": prices.HourlyCandles,
    "closed-hours": prices.ClosedHours,
    "price-sums": prices.HourlyPriceSums,
    "sliding-candles": prices.SlidingCandles,
    "sessions": prices.TopicSessions,
    "latest-prices": prices.LatestPrices,
    "max-drawdown": drawdown.MaxDrawdown,
    "candles-and-drawdown": drawdown.CandlesAndDrawdown,
    "batch-drawdown": drawdown.BatchDrawdown,
    "candle-revisions": revisions.CandleRevisions,
    "fall-alerts": drawdown.DrawdownAlerts,
    "replica": replicas.HoldingReplica,
    "distinct-changes": replicas.DistinctChanges,
    "corrected-candles": replicas.CorrectedCandles,
    "net-position": replicas.NetPosition,
}

# Parameters supplied by the CLI itself and excluded from the generated options.
_COMMON_QUERY_PARAMS = ("spark", "data_dir")
_COMMON_JOB_PARAMS = ("spark", "feed", "other_feeds", "target", "progress")


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _get_argument_kwargs(param_type: object, default: object) -> dict[str, object]:
    """Return the ``add_argument`` kwargs for a parameter with the given type and default."""
    # The queries' default timestamps are specific to the sample export, so the CLI ignores them.
    datetime_kwargs = {"type": datetime.fromisoformat, "metavar": "UTC_TIME"}
    if param_type == datetime | None:
        return {**datetime_kwargs, "help": "default: now"}
    if param_type is datetime:
        return {**datetime_kwargs, "required": True}
    if param_type is bool:
        return {"action": "store_true"}

    kwargs: dict[str, object] = {}
    if param_type is timedelta:
        kwargs = {"type": _parse_minutes, "metavar": "MINUTES"}
    elif param_type in (int, float):
        kwargs = {"type": param_type}
    elif get_origin(param_type) is Literal:
        kwargs = {"choices": get_args(param_type)}
    if default is inspect.Parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": default, "help": f"default: {default}"}


def _add_command(
    subparsers, name: str, action: Callable, excluded_params: Sequence[str]
):
    """Add a query or job subcommand with an option for each parameter that is not excluded."""
    description = inspect.getdoc(action)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    type_hints = get_type_hints(action)
    parameters = inspect.signature(action).parameters
    options = [option for option in parameters if option not in excluded_params]
    for option in options:
        kwargs = _get_argument_kwargs(type_hints[option], parameters[option].default)
        parser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
    parser.set_defaults(action=action, options=options, parser=parser)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, can_print: bool) -> None:
    source_group = parser.add_argument_group(
        "source", "bare feeds have the envelope at top level"
    )
    for prefix in ("", "bare-"):
        source_group.add_argument(
            f"--{prefix}files", metavar="PATH", help="landed Parquet records"
        )
        source_group.add_argument(
            f"--{prefix}topics", nargs="+", metavar="TOPIC", help="Kafka topics"
        )
    source_group.add_argument(
        "--files-per-batch", type=int, metavar="N", help="default: all waiting"
    )

    kafka_group = parser.add_argument_group("Kafka")
    kafka_group.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="bootstrap servers"
    )
    kafka_group.add_argument(
        "--starting-offsets",
        choices=get_args(StartingOffsets),
        default="earliest",
        help="where the first run starts; default: earliest",
    )
    kafka_group.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="any option of Spark's Kafka source; may be repeated",
    )

    output_group = parser.add_mutually_exclusive_group(required=True)
    output_group.add_argument("--target", help="folder for the job's tables")
    if can_print:
        output_group.add_argument(
            "--console", action="store_true", help="print rows instead"
        )
        parser.add_argument(
            "--rows",
            type=int,
            default=ALL_ROWS,
            metavar="N",
            help="most to print; default: all",
        )
    parser.add_argument(
        "--progress", required=True, help="folder for offsets and state"
    )

    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--drain", action="store_true", help="end when the input is used up"
    )
    mode_group.add_argument(
        "--every",
        type=_parse_seconds,
        default=NO_TRIGGER_DELAY,
        metavar="SECONDS",
        help="time between batches",
    )
    mode_group.add_argument(
        "--result", action="store_true", help="only print what has been published"
    )
    mode_group.add_argument(
        "--compact", action="store_true", help="only compact a stopped job's tables"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all queries and jobs."""
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="kind", required=True)

    query_parser = subparsers.add_parser(
        "query", help="run a query over exported tables"
    )
    commands = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in plans.catalog().items():
        command = _add_command(commands, name, query, _COMMON_QUERY_PARAMS)
        command.add_argument("data_dir", help="folder that holds the tables")
        command.add_argument(
            "--output", help="new Parquet folder; default: print the first rows"
        )

    stream_parser = subparsers.add_parser(
        "stream", help="run a streaming job over a feed"
    )
    commands = stream_parser.add_subparsers(required=True, metavar="JOB")
    for name, job_class in JOBS.items():
        excluded_params = (
            _COMMON_JOB_PARAMS
            if job_class.keeps_state
            else (*_COMMON_JOB_PARAMS, "state_partitions")
        )
        command = _add_command(commands, name, job_class, excluded_params)
        _add_job_arguments(command, can_print=issubclass(job_class, SingleQueryJob))
    return parser


def _build_feeds(args: argparse.Namespace) -> list[Feed]:
    feeds: list[Feed] = []
    for wrapped, files, topics in (
        (True, args.files, args.topics),
        (False, args.bare_files, args.bare_topics),
    ):
        if files:
            feeds.append(FileFeed(files, wrapped, args.files_per_batch))
        if topics:
            if not args.brokers:
                args.parser.error("topics need --brokers")
            options = dict(args.kafka_option)
            feeds.append(
                KafkaFeed(args.brokers, topics, wrapped, args.starting_offsets, options)
            )
    if not feeds:
        args.parser.error(
            "name a source: --files, --topics, --bare-files or --bare-topics"
        )
    if len(feeds) > 1 and not hasattr(args.action, "other_feeds"):
        args.parser.error("this job reads a single source")
    return feeds


def _get_options(args: argparse.Namespace) -> dict[str, object]:
    return {option: getattr(args, option) for option in args.options}


def _run_query(args: argparse.Namespace, spark: SparkSession) -> None:
    result_df = args.action(spark, args.data_dir, **_get_options(args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _run_job(args: argparse.Namespace, spark: SparkSession) -> None:
    if (args.result or args.compact) and not args.target:
        args.parser.error("--result and --compact need --target")
    (feed, *other_feeds), options = _build_feeds(args), _get_options(args)
    if other_feeds:
        options["other_feeds"] = other_feeds
    job = args.action(spark, feed, args.target, args.progress, **options)
    if args.result:
        job.result().show(truncate=False)
    elif args.compact:
        job.compact()
    elif args.target:
        job.run(args.drain, args.every)
    else:
        job.show(args.drain, args.every, args.rows)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, creating a SparkSession if none is given."""
    args = build_parser().parse_args(argv)
    handler = _run_query if args.kind == "query" else _run_job
    handler(args, spark or build_session(args.local))
