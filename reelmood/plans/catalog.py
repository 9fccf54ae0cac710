"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmood.plans import (
    insights,
    models,
    pages,
    quality,
    records,
    reports,
    runs,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            runs,
            pages,
            records,
            reports,
            models,
            quality,
            insights,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
