"""Job registry: discover jobs and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tierhouse.jobs import (
    audits,
    cleansing,
    increments,
    ingestion,
    models,
    profiles,
    reports,
    runs,
    stars,
    storage,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    ingestion,
    cleansing,
    stars,
    runs,
    storage,
    audits,
    profiles,
    increments,
    streams,
    reports,
    models,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module``, keyed by name."""
    functions = {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    }
    return {
        name: function
        for name, function in functions.items()
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in discover_jobs(module).items()
    }
