"""Registry of runnable jobs. A job is a public function in a package's ``jobs`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = ["plans", "steps", "quality", "features", "reports", "models", "streaming"]


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return a package's jobs by name, in definition order."""
    module = import_module(f"lendloom.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all packages, keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
