"""Registry of all queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from eventlens.queries import daily, dashboard, live, loading, models, quality, study

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (loading, daily, study, live, quality, dashboard, models)
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
