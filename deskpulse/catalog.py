"""Registry of jobs that the CLI can list and run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
AnyJob = TypeVar("AnyJob", bound=Job)

JOB_PACKAGES = ("plans", "jobs", "analytics", "learning", "streaming")

_job_registry: dict[str, Job] = {}


def job(function: AnyJob) -> AnyJob:
    """Register a function taking `(spark, data_dir, ...)` under its own name and return it unchanged."""
    registered_job = _job_registry.get(function.__name__, function)
    if registered_job.__module__ != function.__module__:
        raise ValueError(
            f"{registered_job.__module__} already has a job named {function.__name__}"
        )
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
