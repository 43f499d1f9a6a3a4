"""Command-line interface: `python -m tablelearn JOB --data FOLDER [options]`.

A job's options are derived from its function's scalar parameters, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tablelearn.plans import (
    continued_training,
    datasets,
    features,
    logistic,
    network_training,
    photos,
    run_logs,
    sampling,
    saved_models,
    scoring,
    streams,
    transfer,
)
from tablelearn.session import session_builder
from tablelearn.sources.tables import overwrite_table

JOB_MODULES = (
    datasets,
    sampling,
    features,
    photos,
    logistic,
    network_training,
    continued_training,
    transfer,
    scoring,
    saved_models,
    run_logs,
    streams,
)

# Maps each supported parameter annotation to its argparse type.
OPTION_TYPES = {int: int, float: float, str: str, str | None: str}

OPTION_HELP = {
    "archives": "a folder of NPZ files",
    "batch_size": "examples per batch",
    "epochs": "passes over the examples",
    "fraction": "the share of the rows to take",
    "id_pattern": "a regular expression whose first group finds an archive's id in its path",
    "landing": "the folder in which new files arrive",
    "max_depth": "the lowest label that is taken for a mistake",
    "model": "a saved model: the folder that a job saved it in, or its name in net_weights",
    "onnx": "a pretrained network as an ONNX file",
    "output": "the folder for the model and tables that the job writes; by default a new one",
    "pause_after": "the epoch after which training goes on from the saved state",
    "photos": "a folder of photo files, laid out as SPLIT/CLASS/FILE",
    "rate": "the chance that a feature is dropped",
    "replaced": "the network whose folder is saved over",
    "replacement": "the network that is saved in its place",
    "return_type": "the Spark type of the function's results",
    "rows": "how many rows to show",
    "schema": "the columns that the parser yields",
    "seed": "the seed of the random draws",
    "shard_rows": "examples per shard",
    "share": "the chance that a row is scored",
    "steps": "updates to make",
    "steps_per_epoch": "batches to draw per epoch",
}

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    _spark, _data_dir, *params = inspect.signature(job).parameters.values()
    return [param for param in params if param.annotation in OPTION_TYPES]


def _format_option_help(option: inspect.Parameter) -> str:
    help_text = OPTION_HELP.get(option.name, "")
    has_default = option.default not in (None, inspect.Parameter.empty)
    return f"{help_text} (default: {option.default})" if has_default else help_text


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tablelearn", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--result", help="a folder to store the result in; else it is shown"
        )
        for option in _get_job_options(job):
            subparser.add_argument(
                "--" + option.name.replace("_", "-"),
                type=OPTION_TYPES[option.annotation],
                required=option.default is inspect.Parameter.empty,
                default=option.default,
                help=_format_option_help(option),
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by `args`, then show or write its result."""
    job = args.function
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result_df = job(spark, args.data, **options)
    if args.result:
        overwrite_table(result_df, args.result)
    else:
        result_df.show()


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job from `modules` in its own Spark session."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablelearn").setLevel(logging.INFO)
    with session_builder(f"tablelearn {args.job}").getOrCreate() as spark:
        run(spark, args)
