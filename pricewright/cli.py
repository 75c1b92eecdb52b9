"""Command-line interface: ``python -m pricewright JOB DATA_DIR [options]``.

Options are generated from each job's keyword-only parameters to keep the CLI and Python API in sync.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs import all_jobs
from pricewright.operators.images.networks import onnx_network
from pricewright.session import start_session
from pricewright.settings import QUICK_SETTINGS
from pricewright.sources.outputs import Output

Jobs = Mapping[str, Callable[..., DataFrame]]

_MAX_DISPLAY_ROWS = 20


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's keyword-only parameters, except ``predictor``, which is Python API only."""
    params = inspect.signature(job).parameters.values()
    return [p for p in params if p.kind is p.KEYWORD_ONLY and p.name != "predictor"]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    default = option.default
    if option.name == "settings":
        parser.add_argument(
            "--quick", action="store_true", help="grow only a few shallow trees"
        )
    if option.name == "network":
        parser.add_argument(
            flag, metavar="ONNX_FILE", help="a pretrained image network"
        )
    elif is_dataclass(default):
        parser.add_argument(flag, nargs="+", default=[], metavar="FIELD=VALUE")
    elif default is option.empty or default is None:
        parser.add_argument(flag, required=default is not None)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", type=type(default[0]), default=default)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job, defaulting to the catalog jobs."""
    parser = argparse.ArgumentParser(
        prog="pricewright", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job_name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(job_name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--result-dir", help="save the returned rows here, not just show some"
        )
        for option in _get_job_options(job):
            _add_option(command, option)
    return parser


def apply_overrides[Fields](settings: Fields, overrides: Sequence[str]) -> Fields:
    """Return settings with overrides applied, e.g. ``debug=true`` or ``text.components=100``."""
    for override in overrides:
        field_path, _, raw_value = override.partition("=")
        field_name, _, nested_path = field_path.partition(".")
        if nested_path:
            value = apply_overrides(
                getattr(settings, field_name), [f"{nested_path}={raw_value}"]
            )
        else:
            try:
                value = json.loads(raw_value)
            except json.JSONDecodeError:
                value = raw_value
        settings = replace(settings, **{field_name: value})
    return settings


def _build_job_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for option in _get_job_options(args.job):
        value = getattr(args, option.name)
        if is_dataclass(option.default):
            is_quick = option.name == "settings" and args.quick
            value = apply_overrides(
                QUICK_SETTINGS if is_quick else option.default, value
            )
        elif option.name == "network" and value:
            value = onnx_network(spark, value)
        kwargs[option.name] = value
    return kwargs


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the selected job, optionally save its result, and display the first rows."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    job_name = args.job.__name__
    spark = SparkSession.getActiveSession() or start_session(f"pricewright {job_name}")
    result_df = args.job(spark, args.data_dir, **_build_job_kwargs(spark, args))
    if args.result_dir:
        result_df = Output.at(spark, args.result_dir).save_table(job_name, result_df)
    result_df.show(_MAX_DISPLAY_ROWS)
