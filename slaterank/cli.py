"""Command-line interface: ``python -m slaterank JOB FOLDER [options]``.

Each job in the job modules becomes a subcommand, with its keyword-only parameters as options.
"""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from slaterank.plans import (
    click_models,
    click_rates,
    diagnostics,
    estimates,
    evaluation,
    experiments,
    factor_models,
    loading,
    quality,
    rankings,
    rating_matrix,
    similarity,
    splits,
    steps,
)
from slaterank.session import build_session
from slaterank.sources.scratch import temporary_scratch
from slaterank.streaming import counts, serving, users

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    evaluation,
    loading,
    quality,
    estimates,
    splits,
    click_rates,
    rankings,
    diagnostics,
    experiments,
    similarity,
    rating_matrix,
    factor_models,
    click_models,
    counts,
    users,
    serving,
    steps,
)

# Help text for common options. Job-specific options are documented in the job's description.
_OPTION_HELP = {
    "fraction": "share of the displays to use",
    "holdout": "share of the used displays to validate on",
    "seed": "seed of the hashes that draw displays",
    "reg": "unclicked impressions added to every ad's rate",
    "k": "positions of a ranking that count",
    "n": "how many to consult or list",
    "descending": "put the highest score first",
    "quiet": "skip the previews and the elapsed time",
    "rank": "length of the user and ad vectors",
    "iterations": "passes of the fit",
    "reg_param": "penalty on a vector's squared length, per rating",
    "implicit": "also take unclicked pairs as weak negatives",
    "alpha": "extra weight of a click in the implicit model",
    "factor_seed": "seed of the starting vectors",
    "files_per_batch": "most files of one input in a batch",
    "every": "keep running, with a batch at this interval, such as '1 minute'",
}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Find the public functions in ``modules`` that take ``folder`` and return a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
        if "folder" in member.__annotations__
        and member.__annotations__["return"] is DataFrame
    }


def build_parser(
    program: str = "slaterank",
    program_description: str = "Rank ads and measure the rankings.",
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description=program_description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder", help="the folder that holds the input files or tables"
        )
        for param in _get_keyword_only_params(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    default = getattr(param.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def parse_job_options(args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments. Raises ValueError if a setting is out of range."""
    values, options = vars(args), {}
    for param in _get_keyword_only_params(args.job):
        if dataclasses.is_dataclass(param.default):
            fields = {
                field.name: values[field.name]
                for field in dataclasses.fields(param.default)
            }
            options[param.name] = dataclasses.replace(param.default, **fields)
        else:
            options[param.name] = values[param.name]
    return options


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job, and save its result as Parquet or print its first rows."""
    options = parse_job_options(args)
    result_df = args.job(spark, args.folder, **options)
    job_prints_result = options.get("quiet") is False
    if args.save:
        result_df.write.parquet(args.save)
    elif not job_prints_result:
        result_df.show(50, truncate=100)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    parser = parser or build_parser()
    args = parser.parse_args(argv)
    spark_conf = dict(setting.partition("=")[::2] for setting in args.conf)
    with build_session(args.master, spark_conf) as spark, temporary_scratch(spark):
        try:
            run(spark, args)
        except (ValueError, FileNotFoundError) as error:
            parser.exit(2, f"slaterank: {error}\n")


def _get_keyword_only_params(job: Job) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _add_option(
    subparser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    flag = "--" + name.replace("_", "-")
    help_text = f"{_OPTION_HELP.get(name, '')} (default: %(default)s)"
    if name == "output":
        # Scratch directories are deleted when the command exits, so require a persistent path.
        subparser.add_argument(
            flag, required=True, help="the folder for the job's stored tables"
        )
    elif annotation is bool:
        action = argparse.BooleanOptionalAction
        subparser.add_argument(flag, action=action, default=default, help=help_text)
    else:
        value_type = (typing.get_args(annotation) or [annotation])[0]
        nargs = "+" if typing.get_origin(annotation) is Sequence else None
        subparser.add_argument(
            flag, type=value_type, nargs=nargs, default=default, help=help_text
        )
