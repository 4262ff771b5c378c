"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from platterwatch.queries import (
    comparisons,
    dashboards,
    disks,
    drilldowns,
    estimates,
    ingestion,
    live,
    predictions,
    published,
    rates,
    sensors,
    upkeep,
    vaults,
)

QUERY_MODULES = (
    published,
    ingestion,
    comparisons,
    dashboards,
    drilldowns,
    upkeep,
    disks,
    vaults,
    rates,
    sensors,
    live,
    estimates,
    predictions,
)


class Query(NamedTuple):
    """A query function and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def description(self) -> str:
        """The query's docstring, describing its result, purpose and columns."""
        return inspect.getdoc(self.run)


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return a ``Query`` for each public function defined in ``module``, keyed by name."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in _discover_queries(module).items()
}
