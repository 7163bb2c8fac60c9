"""Run a ledger job, audit or report against the specified sources and targets."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path
from types import UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import locations
from ledgerflow.commands import COMMANDS
from ledgerflow.functions.dates import FORMAT_BY_NAME, DateFormat
from ledgerflow.session import build_session
from ledgerflow.sinks import Table
from ledgerflow.sources.folders import RECORD_FILE_PATTERN, WORKBOOK_PATTERN, FileFolder
from ledgerflow.sources.topics import Topic
from ledgerflow.streaming.runtime import StreamSettings

_LOCATION_METAVARS = {
    Table: "TABLE",
    Topic: "TOPIC",
    DataFrame: "SOURCE",
    FileFolder: "FOLDER",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    run(build_session(f"ledgerflow {args.command}"), args)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each `COMMANDS` entry and options derived from its signature."""
    parser_kwargs = {
        "epilog": locations.LOCATION_SYNTAX_HELP,
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    parser = argparse.ArgumentParser(
        prog="ledgerflow", description=__doc__, **parser_kwargs
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in COMMANDS.items():
        description = inspect.getdoc(func)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, **parser_kwargs
        )
        for param, param_type in _get_typed_parameters(func):
            _add_option(subparser, param, param_type)
        if typing.get_type_hints(func)["return"] is DataFrame:
            subparser.add_argument(
                "--output",
                metavar="TABLE",
                help="store the result instead of showing it",
            )
        subparser.add_argument(
            "--connections",
            type=Path,
            metavar="FILE",
            help="JSON with jdbc and kafka options",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the command, then await its streaming query, write or show its DataFrame, or print its counts as JSON."""
    resolver = locations.LocationResolver(
        **json.loads(args.connections.read_text()) if args.connections else {}
    )
    func = COMMANDS[args.command]
    kwargs = {
        p.name: _resolve_argument(spark, resolver, args, p.name, param_type)
        for p, param_type in _get_typed_parameters(func)
    }
    result = func(
        **{name: value for name, value in kwargs.items() if value is not None}
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.output:
        resolver.table(args.output).replace(result)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(json.dumps(result, default=asdict))


def _get_typed_parameters(func: Callable) -> list[tuple[inspect.Parameter, type]]:
    """Return each parameter with its annotated type, unwrapping `X | None` to `X`."""
    hints = typing.get_type_hints(func)
    param_types = {
        name: typing.get_args(hint)[0] if isinstance(hint, UnionType) else hint
        for name, hint in hints.items()
    }
    return [
        (param, param_types[name])
        for name, param in inspect.signature(func).parameters.items()
    ]


def _add_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, param_type: type
) -> None:
    flag = "--" + param.name.replace("_", "-")
    required = param.default is param.empty
    if param_type is StreamSettings:
        parser.add_argument("--checkpoint", required=True, metavar="FOLDER")
        parser.add_argument(
            "--interval", default=StreamSettings.interval, help="default: %(default)s"
        )
        parser.add_argument(
            "--drain", action="store_true", help="read all there is, then end"
        )
    elif param_type in _LOCATION_METAVARS:
        parser.add_argument(
            flag, required=required, metavar=_LOCATION_METAVARS[param_type]
        )
        if param_type is FileFolder:
            pattern = (
                RECORD_FILE_PATTERN if param.name == "exports" else WORKBOOK_PATTERN
            )
            parser.add_argument(
                "--pattern",
                default=pattern,
                help="file names to take; default: %(default)s",
            )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif typing.get_origin(param_type) is Sequence:
        choices = FORMAT_BY_NAME if param_type == Sequence[DateFormat] else None
        parser.add_argument(flag, required=required, nargs="+", choices=choices)
    elif param_type is not SparkSession:
        help_text = None if required else f"default: {param.default}"
        parser.add_argument(flag, required=required, type=param_type, help=help_text)


def _resolve_argument(
    spark: SparkSession,
    resolver: locations.LocationResolver,
    args: argparse.Namespace,
    name: str,
    param_type: type,
):
    if param_type is SparkSession:
        return spark
    if param_type is StreamSettings:
        return StreamSettings(args.checkpoint, args.interval, args.drain)
    converters = {
        Table: resolver.table,
        Topic: resolver.topic,
        DataFrame: lambda location: resolver.read(spark, location),
        FileFolder: lambda path: FileFolder(path, args.pattern),
        Sequence[DateFormat]: lambda format_names: [
            FORMAT_BY_NAME[format_name] for format_name in format_names
        ],
    }
    raw_value = getattr(args, name)
    return (
        converters[param_type](raw_value)
        if raw_value is not None and param_type in converters
        else raw_value
    )
