"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Mapping, Sequence

from tabloom import plans, streaming
from tabloom.session import build_session

OPTIONS = {
    "output_dir": {
        "help": "folder for the job's tables and reports (default: spark.tabloom.output.dir)"
    },
    "run_date": {
        "help": "date to file the outputs under, as YYYY-MM-DD (default: today)"
    },
    "version": {"type": int, "help": "model version"},
    "run_no": {"type": int, "help": "stored run (default: the latest)"},
    "seed": {"type": int, "help": "seed of the random choice"},
    "seconds": {"type": float, "help": "time budget"},
    "trial": {"action": "store_true", "help": "train on a fifth of the listings"},
    "stored": {
        "action": "store_true",
        "help": "restart from what an earlier run left in the output folder",
    },
    "strategy": {
        "type": lambda text: None if text == "none" else text,
        "help": "mean, iterative, bayesian, knn, none",
    },
    "model_name": {"help": "one of the compared models"},
    "one_hot": {
        "action": argparse.BooleanOptionalAction,
        "help": "give each category level a 0/1 column (default)",
    },
    "scale": {
        "action": argparse.BooleanOptionalAction,
        "help": "standardise the numeric features (default)",
    },
}


def all_jobs() -> dict[str, plans.Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(plans.JOBS.items()))


def build_arg_parser(
    jobs: Mapping[str, plans.Job] | None = None,
) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs`` (default: all tabular jobs)."""
    parser = argparse.ArgumentParser(
        prog="tabloom", description="Tabular profiling, features and models on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job_fn in (jobs or all_jobs()).items():
        description = inspect.getdoc(job_fn).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing its first rows",
        )
        for option in OPTIONS:
            if option in inspect.signature(job_fn).parameters:
                subparser.add_argument(
                    "--" + option.replace("_", "-"),
                    default=argparse.SUPPRESS,
                    **OPTIONS[option],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, plans.Job] | None = None
) -> None:
    """Parse the arguments and run the selected job from ``jobs`` (default: all tabular jobs)."""
    jobs = jobs or all_jobs()
    options = vars(build_arg_parser(jobs).parse_args(argv))
    job_fn = jobs[options.pop("job")]
    output_path = options.pop("save")
    result_df = job_fn(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
