"""Job entry points.

Each job is a function ``job(spark, data_dir)`` that reads tables from ``data_dir`` and returns a
DataFrame. Jobs that write output also accept ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules contain DuckDB reference queries for the jobs
with exact results.
"""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wreckoner.jobs import (
    loading,
    preparing,
    profiling,
    saved_models,
    streams,
    trials,
)

JOB_MODULES = (
    loading,
    profiling,
    preparing,
    trials,
    saved_models,
    streams,
)


def all_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
