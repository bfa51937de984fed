"""Discovery of built-in jobs, so the CLI can look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from txnlens import models, plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def iter_job_modules() -> Iterator[ModuleType]:
    """Import and yield every module in the job packages."""
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def discover_jobs() -> dict[str, Job]:
    """Return every function whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in iter_job_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
