"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql.streaming import StreamingQuery

from tractwise.plans import (
    deliveries,
    diagnostics,
    exploration,
    features,
    models,
    profiling,
    splitting,
    study,
    tables,
    tuning,
    valuation,
)
from tractwise.session import build_session
from tractwise.streaming import accuracy, archives, drift, scoring
from tractwise.streaming.feeds import Pace

_BATCH_MODULES = (deliveries, tables, profiling, splitting, exploration, features)
_MODEL_MODULES = (models, diagnostics, tuning, valuation, study)
_STREAM_MODULES = (archives, scoring, drift, accuracy)
_JOB_MODULES = (*_BATCH_MODULES, *_MODEL_MODULES, *_STREAM_MODULES)
_ARGUMENT_TYPES = {str: str, str | None: str, int: int, float: float}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Return jobs by name. A job is a public function whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tractwise", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_arguments(subparser, inspect.signature(job))
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job from ``modules``."""
    arguments = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tractwise").setLevel(logging.INFO)

    job = arguments.pop("job")
    output_path = arguments.pop("save_to", None)
    if "interval" in arguments:
        arguments["pace"] = Pace(
            **{field.name: arguments.pop(field.name) for field in fields(Pace)}
        )
    spark = build_session()
    spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", "WARN"))
    result = job(spark, **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(100, truncate=80)


def _add_arguments(
    parser: argparse.ArgumentParser, signature: inspect.Signature
) -> None:
    for name, parameter in signature.parameters.items():
        arg_type = _ARGUMENT_TYPES.get(parameter.annotation)
        flag = "--" + name.replace("_", "-")
        if arg_type and parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        elif arg_type:
            parser.add_argument(flag, type=arg_type, default=parameter.default)
        elif parameter.annotation == Sequence[int]:
            parser.add_argument(flag, type=int, nargs="+", default=parameter.default)
    if "pace" in signature.parameters:
        parser.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)
        parser.add_argument(
            "--interval", help="keep running, a batch this often: '1 minute'"
        )
    else:
        parser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
