"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattvault.plans import (
    archiving,
    audits,
    catalog_steps,
    diagnostics,
    exchange,
    history,
    maintenance,
    models,
    reading_steps,
    staging,
    storage_steps,
    streams,
)

_QUERY_MODULES = (
    staging,
    archiving,
    maintenance,
    exchange,
    streams,
    audits,
    history,
    diagnostics,
    models,
    catalog_steps,
    reading_steps,
    storage_steps,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
