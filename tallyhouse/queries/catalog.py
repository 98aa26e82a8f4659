"""Query lookup by name for the CLI."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    audits,
    dashboard,
    feeds,
    offers,
    outbreaks,
    predictions,
    revisions,
    snapshots,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    snapshots,
    feeds,
    offers,
    warehouse,
    dashboard,
    audits,
    revisions,
    outbreaks,
    streams,
    predictions,
)


def get_all_queries() -> dict[str, Query]:
    """Return the query modules' public functions, keyed by name in definition order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
