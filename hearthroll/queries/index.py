"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthroll.queries import (
    clients,
    history,
    masks,
    publishing,
    quality,
    report,
    staff,
    streams,
    tabs,
    workbooks,
)

QUERY_MODULES = (
    report,
    masks,
    tabs,
    publishing,
    workbooks,
    staff,
    clients,
    quality,
    history,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
