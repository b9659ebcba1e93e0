"""Discovery of jobs and reports by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tallyrail import plans, streaming


@cache
def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose required parameters are exactly ``(spark, folder)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    required == ["spark", "folder"]
                    and function.__module__ == module.name
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))
