"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotbook.queries import analysis, books, ledgers, models, sheets, stock, streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sheets, ledgers, stock, analysis, models, books, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def queries_with_parameter(parameter: str) -> list[str]:
    """Return the sorted names of the queries that accept ``parameter``."""
    signatures = {name: inspect.signature(query) for name, query in QUERIES.items()}
    return sorted(
        name for name in signatures if parameter in signatures[name].parameters
    )


REPORTS_ON_BOOKS = queries_with_parameter("books_dir")
