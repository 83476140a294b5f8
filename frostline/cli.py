"""Command-line interface: ``frostline JOB --data-dir FOLDER``, plus one option per additional job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from frostline.catalog import get_all_jobs
from frostline.session import build_session, resolve_output_dir
from frostline.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

OPTION_HELP = {
    "data_dir": "folder with the input tables",
    "output_dir": "folder for the tables and saved progress; a new one under spark.checkpoint.dir if left out",
    "follow": "keep running and wait for new files",
    "interval_seconds": "time between batches while following",
    "max_files_per_batch": "work off a backlog in batches of at most this many files",
    "topic_filter": "MQTT filter of the topics that carry readings",
    "all_dialects": "also read the firmware's ml_ keys",
    "view": "saved filter: 'All Trucks', 'Spoiled Only' or 'Safe Only'",
    "device_id": "the truck to show",
    "length": "number of alerts in a list",
    "limit": "temperature in °C above which frozen goods have thawed",
    "threshold": "percentage of spoiled trucks above which to alert",
    "loads": "number of loads to cut the new archive rows into",
    "buckets": "number of device buckets in the lake",
    "tile_cells": "side, in grid cells, of the map tiles that are searched in one task",
    "document_source": "Spark data source of an outside store for the documents",
    "document_options": "options of that data source, as a JSON object",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="frostline", description="Spark jobs for refrigerated fleet telemetry."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in get_all_jobs().items():
        description = inspect.getdoc(job_func).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, job_func)
        subparser.add_argument(
            "--master", help="Spark master; that of spark-submit if left out"
        )
        subparser.add_argument(
            "--save-to",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("frostline").setLevel(logging.INFO)

    job_func = get_all_jobs()[options.pop("job")]
    save_to = options.pop("save_to")
    spark = build_session(options.pop("master"))
    if "follow" in options:
        options["pace"] = TriggerConfig(
            **{
                field.name: options.pop(field.name)
                for field in dataclasses.fields(TriggerConfig)
            }
        )
    if "output_dir" in options:
        options["output_dir"] = resolve_output_dir(spark, options["output_dir"])
        log.info("tables go to %s", options["output_dir"])

    try:
        result_df = job_func(spark, **options)
    except FileNotFoundError as exc:
        raise SystemExit(f"frostline: {exc}") from exc
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=48)


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    type_hints = typing.get_type_hints(func)
    for name, param in inspect.signature(func).parameters.items():
        param_type = next(iter(typing.get_args(type_hints[name])), type_hints[name])
        flag = f"--{name.replace('_', '-')}"
        if name == "spark":
            continue
        if param_type is TriggerConfig:
            _add_options(parser, TriggerConfig)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true", help=OPTION_HELP[name])
        elif param.default is param.empty:
            parser.add_argument(
                flag, type=param_type, required=True, help=OPTION_HELP[name]
            )
        else:
            default_suffix = "" if param.default is None else " (default: %(default)s)"
            parser.add_argument(
                flag,
                type=param_type,
                default=param.default,
                help=OPTION_HELP[name] + default_suffix,
            )
