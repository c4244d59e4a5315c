"""CLI that exposes each function in ``commands`` as a subcommand, with its parameters as flags."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.cli.commands import COMMANDS, Denylist, key_and_value
from shelfwise.jobs.archive import Archive
from shelfwise.jobs.denylist import EditableDenylist, load_denylist, open_denylist
from shelfwise.session import build_session
from shelfwise.sources.snapshots import SnapshotStore
from shelfwise.sources.topics import Topic, open_topic
from shelfwise.streaming.batches import StreamRun

# Maps each parameter type to its argparse metavar and help text.
_ARGUMENT_HELP = {
    Topic: ("TOPIC", "a Kafka topic, or a folder in its place"),
    SnapshotStore: ("STORE", "the folder in which a job keeps its tables"),
    Archive: ("FOLDER", "the folder that holds the archive's generations"),
    EditableDenylist: (
        "PATH",
        "an editable denylist: a folder of its own, or one JSON file",
    ),
    DataFrame: ("PARQUET", "a Parquet file or folder"),
    Denylist: (
        "PATH",
        "an editable denylist, JSON with banned_ids, or a .parquet table",
    ),
    StreamRun: ("FOLDER", "where the stream remembers its progress"),
    datetime: ("TIME", "ISO-8601, in UTC unless it names a zone"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show or save the DataFrame it returns, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    spark = spark or build_session(f"shelfwise {args.command}", dict(args.conf))

    command = COMMANDS[args.command]
    result = command(spark, **_resolve_arguments(command, args, spark))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    common = parent_parser.add_argument_group("options of all commands")
    kv_options = {
        "action": "append",
        "default": [],
        "type": key_and_value,
        "metavar": "KEY=VALUE",
    }
    common.add_argument(
        "--conf", help="a Spark setting, such as spark.checkpoint.dir", **kv_options
    )
    common.add_argument(
        "--option",
        help="for all topics; with kafka.bootstrap.servers they are on Kafka",
        **kv_options,
    )
    common.add_argument(
        "--interval", help="keep a stream running at this pace, e.g. '1 minute'"
    )
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="shelfwise")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=[parent_parser], help=summary, description=summary
        )
        for param, param_type in _get_command_parameters(command):
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(flag, **_build_argument_options(param, param_type))
    return parser


def _get_command_parameters(command: Callable) -> list[tuple[inspect.Parameter, type]]:
    """Return each parameter after ``spark`` with its type, unwrapping ``T | None`` to ``T``."""
    _, *params = inspect.signature(command, eval_str=True).parameters.values()
    return [
        (
            param,
            (
                typing.get_args(param.annotation)[0]
                if param.default is None
                else param.annotation
            ),
        )
        for param in params
    ]


def _build_argument_options(param: inspect.Parameter, param_type: type) -> dict:
    if param_type is bool:
        return {"action": "store_true"}
    required = param.default is param.empty
    default = None if required else param.default
    metavar, help_text = _ARGUMENT_HELP.get(param_type, (None, ""))
    return {
        "required": required,
        "default": default,
        "type": int if param_type is int else str,
        "nargs": "+" if param_type == list[str] else None,
        "metavar": metavar,
        "help": help_text if default is None else f"{help_text} (default: {default})",
    }


def _resolve_arguments(
    command: Callable, args: argparse.Namespace, spark: SparkSession
) -> dict:
    """Build the command's keyword arguments, converting CLI values to their annotated types."""
    converters = {
        Topic: lambda name: open_topic(spark, name, dict(args.option)),
        SnapshotStore: lambda path: SnapshotStore(spark, path),
        Archive: lambda path: Archive(spark, path),
        EditableDenylist: lambda path: open_denylist(spark, path),
        DataFrame: lambda path: spark.read.parquet(path),
        Denylist: lambda path: load_denylist(spark, path),
        StreamRun: lambda path: StreamRun(path, args.interval),
        datetime: _parse_timestamp,
    }
    kwargs = {}
    for param, param_type in _get_command_parameters(command):
        value = getattr(args, param.name)
        kwargs[param.name] = (
            converters[param_type](value)
            if value and param_type in converters
            else value
        )
    return kwargs


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
