"""Registry of built-in jobs. Each job takes a SparkSession and an export directory and returns a DataFrame."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

JOB_PACKAGES = (
    "layers",
    "plans",
    "streaming",
    "quality",
    "reports",
    "discovery",
    "models",
)

Job = Callable[[SparkSession, str], DataFrame]
AnyJob = TypeVar("AnyJob", bound=Job)

_JOBS: dict[str, Job] = {}


def job(function: AnyJob) -> AnyJob:
    """Register a function as a CLI job under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import the modules in `JOB_PACKAGES` and return all registered jobs, keyed and sorted by name."""
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"tunelake.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
