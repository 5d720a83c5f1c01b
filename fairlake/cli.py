"""Run a job from the command line: ``python -m fairlake JOB DATA_DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fairlake.plans import (
    audits,
    disparities,
    evaluation,
    ingestion,
    layers,
    preparation,
    profiles,
    searches,
    steps,
    streams,
    studies,
    training,
)
from fairlake.session import build_session
from fairlake.sources.lake import Lake

JOB_MODULES = (
    ingestion,
    layers,
    audits,
    profiles,
    disparities,
    preparation,
    training,
    studies,
    evaluation,
    searches,
    streams,
    steps,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fairlake", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job, job_name=name, lake=None, model=None)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", help="write the result to this new folder, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise, print so many rows"
        )
        if "lake" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--lake", help="the folder to keep tables and models in"
            )
            subparser.add_argument(
                "--prefix", default="", help="put before the lake's namespaces"
            )
        if "model" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--model", help="a saved model's path, or its run id in the lake"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fairlake").setLevel(logging.INFO)

    spark = build_session(f"fairlake {args.job_name}")
    job_kwargs = {"lake": Lake(spark, args.lake, args.prefix)} if args.lake else {}
    if args.model:
        job_kwargs["model"] = args.model
    result_df = args.job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=40)
