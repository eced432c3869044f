"""Jobs and reports as functions that take a session and a snapshot folder and return a DataFrame.

Each job runs in a new workspace under `spark.checkpoint.dir`, so the snapshot is never modified.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    module_infos = (
        module for module in pkgutil.iter_modules(__path__) if not module.ispkg
    )
    modules = [import_module(f"{__name__}.{module.name}") for module in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
