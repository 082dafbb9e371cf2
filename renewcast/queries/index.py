"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from renewcast.queries import (
    audits,
    files,
    incremental,
    learning,
    preparation,
    reports,
    runs,
    scoring,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            runs,
            preparation,
            files,
            audits,
            learning,
            scoring,
            reports,
            incremental,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
