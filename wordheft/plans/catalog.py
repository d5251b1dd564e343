"""Registry of all named jobs, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wordheft.plans import (
    background,
    changes,
    counts,
    estimates,
    exports,
    index,
    keywords,
    scoring,
    search,
    similarity,
    statistics,
    stored_runs,
    streams,
    timeline,
    tokens,
    topics,
    vectors,
)

_MODULES = (
    *(
        scoring,
        tokens,
        counts,
        index,
        exports,
        stored_runs,
        background,
        keywords,
        statistics,
    ),
    *(timeline, search, similarity, vectors, topics, changes, streams, estimates),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find this package's public functions that take a ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__.get("return") is DataFrame
    }
