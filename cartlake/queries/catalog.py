"""Registry of queries by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartlake.queries import (
    changes,
    documents,
    embeddings,
    governance,
    layout,
    load,
    ratings,
    reports,
    search,
    sync,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    load,
    layout,
    warehouse,
    reports,
    ratings,
    changes,
    documents,
    sync,
    embeddings,
    search,
    governance,
)
QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
