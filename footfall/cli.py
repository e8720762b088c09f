"""Command-line interface: `python -m footfall <job> <data_dir> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from footfall.session import build_session
from footfall.streaming.feed import Pace

Job = Callable[..., DataFrame]

_SUBJECTS = (
    "plans.report",
    "plans.mart",
    "plans.ingest",
    "plans.facts",
    "plans.marketing",
    "plans.audience",
    "plans.journeys",
    "plans.catalog",
    "plans.quality",
    "plans.estimates",
    "plans.models",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in each subject area's `jobs` module, keyed by name."""
    modules = (import_module(f"footfall.{package}.jobs") for package in _SUBJECTS)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Analytics on an app event log."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder that holds app_events.parquet")
        for option in _get_job_options(job):
            _add_option(subparser, option)
        subparser.add_argument(
            "--export", help="new folder for the result, instead of showing it"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    job, params = discover_jobs()[args.job], vars(args)
    if "every" in params:
        stream_options = Pace(args.every, args.files_per_batch, args.buckets)
        params = params | {"pace": stream_options}
    result = job(
        spark, args.data_dir, **{o.name: params[o.name] for o in _get_job_options(job)}
    )
    if args.export:
        result.write.format(args.format).option("header", True).save(args.export)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    with build_session(args.local) as spark:
        run(spark, args)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    if option.annotation is Pace:
        parser.add_argument(
            "--every", help="keep looking for files, such as every '5 minutes'"
        )
        parser.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)
        parser.add_argument(
            "--buckets", type=int, default=Pace.buckets, help="parts of a day"
        )
    elif option.annotation is bool:
        parser.add_argument(f"--{option.name}", action="store_true")
    else:
        arg_type = option.annotation if option.annotation in (int, float) else str
        hint = None if option.default is None else "default: %(default)s"
        parser.add_argument(
            f"--{option.name}", type=arg_type, default=option.default, help=hint
        )
