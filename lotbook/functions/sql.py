"""Helpers for safely embedding Python values and column names in SQL expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape the dollar sign so that Spark does not apply variable substitution to "${name}".
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | date | int) -> str:
    """Format a string, date or integer as a SQL literal."""
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    return f"{value:d}"


def identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for use in ``agg`` and ``groupBy``."""
    return [expr(expression) for expression in expressions]
