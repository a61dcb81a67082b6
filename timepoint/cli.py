"""Command-line interface. See ``python -m timepoint --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from timepoint.config import MIN_SAMPLES, ON_TIME_SECONDS, UTC, ScoringRules
from timepoint.jobs.ingest import land_messages
from timepoint.jobs.layout import DataFolder
from timepoint.jobs.nightly import STAGES, run_nightly
from timepoint.jobs.timetables import load_schedules, profile_schedules
from timepoint.operators.reports import summarise_top_routes
from timepoint.plans import (
    ingest,
    models,
    network,
    operations,
    reports,
    scoring,
    serving,
    streams,
    timetables,
)
from timepoint.session import session_builder
from timepoint.sources.messages import read_message_files
from timepoint.sources.schedule import read_schedule_records, list_schedule_versions
from timepoint.sources.tables import read_table

_PLAN_MODULES = (
    ingest,
    timetables,
    scoring,
    serving,
    reports,
    operations,
    network,
    models,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``plans`` modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    rules = ScoringRules(options.on_time_seconds, options.min_samples)
    run_nightly(spark, options.root, options.stages, rules, options.zone).show(
        truncate=False
    )
    if "route_scores" in options.stages:
        summarise_top_routes(
            read_table(spark, DataFolder(spark, options.root).table("route_scores"))
        ).show(truncate=False)


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    descriptors = options.descriptors and options.descriptors.read_bytes()
    landing = land_messages(
        DataFolder(spark, options.root),
        read_message_files(spark, options.messages),
        descriptors,
    )
    landing.report().groupBy("feed").sum("attempts", "rejected", "entity_count").show(
        truncate=False
    )


def _load_timetable(spark: SparkSession, options: argparse.Namespace) -> None:
    folder = DataFolder(spark, options.root)
    version = options.version or list_schedule_versions(spark, folder.static)[-1]
    columns = load_schedules(
        folder, read_schedule_records(spark, folder.static, version), [version]
    )
    profile_schedules(folder, columns, [version]).groupBy("table_name").max(
        "row_count"
    ).show(truncate=False)


def _parse_value(target_type: Any, value: Any) -> Any:
    """Convert a command-line value to ``target_type``. Booleans, lists and records are parsed as JSON."""
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin is UnionType:
        return _parse_value(type_args[0], value)
    if (
        isinstance(value, str)
        and target_type is not str
        and (target_type is bool or value.startswith(("[", "{")))
    ):
        value = json.loads(value)
    if origin is Sequence:
        return [
            _parse_value(type_args[0], element)
            for element in (value if isinstance(value, list) else [value])
        ]
    if isinstance(value, dict):
        return target_type(
            **{
                name: _parse_value(get_type_hints(target_type)[name], field_value)
                for name, field_value in value.items()
            }
        )
    return (
        target_type.fromisoformat(value)
        if target_type in (date, datetime)
        else target_type(value)
    )


def parse_query_arguments(
    query: Callable[..., DataFrame], raw_args: dict[str, Any]
) -> dict[str, Any]:
    """Validate command-line values and convert them to keyword arguments for a named query."""
    keyword_params = [
        param
        for param in inspect.signature(query).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]
    param_types = {param.name: param.annotation for param in keyword_params}
    if unknown := raw_args.keys() - param_types.keys():
        raise SystemExit(
            f"{query.__name__} does not take {', '.join(sorted(unknown))}; it takes {list(param_types)}"
        )
    if missing := [
        param.name
        for param in keyword_params
        if param.default is param.empty and param.name not in raw_args
    ]:
        raise SystemExit(f"{query.__name__} needs --set for {', '.join(missing)}")
    arguments = {}
    for name, value in raw_args.items():
        try:
            arguments[name] = _parse_value(param_types[name], value)
        except (KeyError, TypeError, ValueError) as error:
            raise SystemExit(f"Cannot read {name}={value}: {error!r}") from error
    return arguments


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = get_named_queries()[options.name]
    raw_args = {
        name: value
        for name in ("now", "out_dir", "interval")
        if (value := getattr(options, name)) is not None
    }
    raw_args |= {
        name: value
        for name, _, value in (setting.partition("=") for setting in options.set)
    }
    if "interval" in raw_args and "out_dir" not in raw_args:
        raise SystemExit("A stream that keeps running needs --out-dir")
    result = query(spark, options.data_dir, **parse_query_arguments(query, raw_args))
    if options.save:
        result.write.format(options.format).save(options.save)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="timepoint", description="Public transport punctuality analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    nightly = subparsers.add_parser(
        "nightly", help="rebuild the tables and score exports of a data folder"
    )
    nightly.set_defaults(run=_nightly)
    nightly.add_argument("root", help="the folder that holds raw/ and static/")
    nightly.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        help="replay only these stages",
    )
    nightly.add_argument(
        "--zone", default=UTC, help="the time zone of the hour buckets"
    )
    nightly.add_argument("--on-time-seconds", type=int, default=ON_TIME_SECONDS)
    nightly.add_argument("--min-samples", type=int, default=MIN_SAMPLES)

    land = subparsers.add_parser(
        "land", help="decode fetched binary messages into a data folder"
    )
    land.set_defaults(run=_land)
    land.add_argument(
        "messages", help="a folder of <feed>/<source_id>/<run_timestamp>.pb files"
    )
    land.add_argument("root", help="the data folder")
    land.add_argument(
        "--descriptors",
        type=Path,
        help="a descriptor set of the format with a publisher's extensions",
    )

    load = subparsers.add_parser(
        "load-timetable", help="load a download's CSV files as tables"
    )
    load.set_defaults(run=_load_timetable)
    load.add_argument("root", help="the folder that holds static/<version>/")
    load.add_argument(
        "--version", type=int, help="the download to load; by default the newest"
    )

    query = subparsers.add_parser("query", help="run a named query")
    query.set_defaults(run=_query)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument(
        "data_dir", help="a data folder, or a folder of <table>.parquet inputs"
    )
    query.add_argument(
        "--now",
        type=int,
        help="the epoch for which a live view is drawn; by default the present",
    )
    query.add_argument(
        "--out-dir", help="where the query keeps its stored tables and checkpoints"
    )
    query.add_argument(
        "--interval",
        help='keep a stream running, with a batch every so often, such as "30 seconds"',
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="any other parameter",
    )
    query.add_argument(
        "--save", help="write the result to this new path instead of showing it"
    )
    query.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="the format of --save",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("timepoint").setLevel(logging.INFO)
    options.run(session_builder().getOrCreate(), options)
