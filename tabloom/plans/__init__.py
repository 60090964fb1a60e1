"""Ready-to-run jobs.

A job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to ``spark.tabloom.output.dir`` or, if that is unset, a new temporary directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a command-line job under its own name."""
    JOBS[function.__name__] = function
    return function
