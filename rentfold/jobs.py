"""Discover jobs that run on a data directory by their signature, so there is no registry to keep in sync."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentfold import models, plans, reports, streaming

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_jobs() -> dict[str, Job]:
    """Return all public functions that require exactly `spark` and `data_dir`, keyed by name in package order."""
    packages = (plans, reports, models, streaming)
    module_names = (
        info.name
        for p in packages
        for info in pkgutil.iter_modules(p.__path__, f"{p.__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if _is_job(function)
    }
