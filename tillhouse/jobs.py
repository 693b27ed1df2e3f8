"""Job discovery. A job is a public function that takes ``(spark, source, ...)`` and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "quality", "reports", "models", "streaming")


def find_jobs(*packages: str) -> dict[str, Job]:
    """Return the jobs in the given packages (by default, all job packages), keyed by name."""
    jobs = {}
    for package_name in packages or JOB_PACKAGES:
        package = importlib.import_module(f"tillhouse.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            jobs |= {
                obj.__name__: obj
                for obj in members
                if _is_job(obj) and obj.__module__ == module_info.name
            }
    return jobs


def _is_job(obj: object) -> bool:
    if not inspect.isfunction(obj) or obj.__name__.startswith("_"):
        return False
    signature = inspect.signature(obj)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )
