"""Predefined queries: each takes a session and ``sf_dir``, the folder of source tables, and returns a DataFrame.

Queries run the library's operators and jobs end to end. Job output is written to a new folder in the shared scratch
space; call the job in :mod:`commentlake.plans` directly to choose the location. Each module has a companion ``_sql``
module with an independent reference implementation in DuckDB SQL, and the tests compare their results.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Find the public functions defined in ``modules`` that are annotated to return a DataFrame, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if member.__annotations__.get("return") is DataFrame
    }
