"""Discover batch and streaming jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from forgelens import plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public ``(spark, data_dir, ...)`` functions, keyed by name in definition order."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                is_public_function = (
                    inspect.isfunction(member)
                    and member.__module__ == module.name
                    and not name.startswith("_")
                )
                if is_public_function and list(inspect.signature(member).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    jobs[name] = member
    return jobs
