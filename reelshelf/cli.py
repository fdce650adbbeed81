"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame

from reelshelf import plans
from reelshelf.session import get_session
from reelshelf.sources.csv_tables import write_csv

Job = Callable[..., DataFrame]

CATALOG_MODULES = (
    *(
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
    ),
    "reelshelf.streaming.jobs",
)


def discover_jobs(modules: Sequence[str] = CATALOG_MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI argument for each job parameter after ``data_dir``. Parameters with defaults become options."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if parameter.default is parameter.empty:
            parser.add_argument(name)
            continue
        value_type = (*get_args(parameter.annotation), parameter.annotation)[0]
        if value_type is bool:
            kwargs = {"action": "store_true"}
        else:
            kwargs = {
                "type": value_type,
                "nargs": "*" if isinstance(parameter.default, tuple) else None,
            }
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)r", **kwargs
        )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelshelf", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="a new folder for the result: CSV if named *.csv",
        )
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = CATALOG_MODULES
) -> None:
    """Run the job named in ``argv``, then save its result or show the first rows."""
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelshelf").setLevel(logging.INFO)
    result_df = jobs[job_name](get_session(f"reelshelf {job_name}"), **options)
    if output_path is None:
        result_df.show(50, truncate=80)
    elif output_path.endswith(".csv"):
        write_csv(result_df, output_path)
    else:
        result_df.write.parquet(output_path)
