"""Discover jobs by name and load the reference SQL for the relational ones."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from answerlake import plans, streaming

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (plans, streaming)


def discover_jobs() -> dict[str, Job]:
    """Return every public function in the job packages that takes ``(spark, data_dir)``."""
    modules = (
        importlib.import_module(module.name)
        for package in _JOB_PACKAGES
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs, keyed by name."""
    return {
        name: func
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_options(job: Job) -> dict[str, object]:
    """Return a job's options with their defaults."""
    return job.__kwdefaults__ or {}


def get_sql_definitions() -> dict[str, str]:
    """Map job names to DuckDB queries that compute their default results from the input tables.

    Jobs that read zip archives, decode JSON or iterate have no SQL definition.
    """
    files = (
        file
        for package in _JOB_PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
