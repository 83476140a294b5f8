"""Registry of jobs that can be run by name, and the reference SQL that defines their results."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("frostline.plans", "frostline.streaming")

_JOB_REGISTRY: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function with signature ``(spark, data_dir, ...)`` as a CLI job of the same name."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_JOB_REGISTRY.items()))


def get_sql_definitions() -> dict[str, str]:
    """Return the equivalent DuckDB query over the input tables for each job that can be expressed in SQL."""
    files = [
        file
        for package in JOB_PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(files, key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
