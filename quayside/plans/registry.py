"""Registry of built-in jobs by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import (
    audit,
    datasets,
    estimates,
    files,
    history,
    learning,
    loading,
    merging,
    operations,
)

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (
    datasets,
    files,
    loading,
    merging,
    audit,
    history,
    operations,
    estimates,
    learning,
)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or None if it has no exact result."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
