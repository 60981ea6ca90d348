"""Predefined queries over a directory of the standard tables, each a function of (spark, data_dir).

A plan sets the parameters and runs either individual operators or a full job. Job outputs are written to a scratch
directory in shared storage that exists for the lifetime of the application; call the job directly to retain them.

Each module has a `_sql` counterpart with independent DuckDB reference queries, used by the tests.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

AREAS = ("acquire", "consolidate", "samples", "archive", "models", "streams")


def find_plans() -> dict[str, Plan]:
    """Return the public functions of this package's plan modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
