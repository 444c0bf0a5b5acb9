"""DuckDB SQL reference implementations of the queries, over the same source tables.

Each ``<name>.sql`` holds one query, which can reference the others by name and apply the parsing
macros below to a column. The library never runs this SQL; it exists to validate the Spark jobs.
"""

import re
from functools import cache
from importlib.resources import files

_WHITESPACE = "' ' || chr(9) || chr(13) || chr(10)"
_DATE_PATTERN = r"\d\d?/\d\d?/\d\d\d\d"
_ISO_TIMESTAMP_PATTERN = r"\d\d\d\d-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Macros are expanded in order, so each can only use those defined after it.
_PARSE_MACROS = {
    "read_money": "read_number(translate(TEXT, '$,', ''))",
    "read_number": r"""CASE
        WHEN regexp_full_match(trimmed(TEXT), '[+-]?(0*\d{1,9}(\.\d*)?|\.\d+)')
        THEN CAST(trimmed(TEXT) AS DECIMAL(18, 4)) END""",
    "read_date": f"""CASE WHEN regexp_full_match(trimmed(TEXT), '{_DATE_PATTERN}')
        THEN CAST(try_strptime(trimmed(TEXT), '%m/%d/%Y') AS DATE) END""",
    "read_time": rf"""CASE
        WHEN regexp_full_match(trimmed(TEXT), '{_DATE_PATTERN} \d\d?:\d\d(:\d\d( [AP]M)?)?')
        THEN try_strptime(
            trimmed(TEXT), ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %I:%M:%S %p'])
        WHEN regexp_full_match(trimmed(TEXT), '{_ISO_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(left(trimmed(TEXT), 19) AS TIMESTAMP)
            - coalesce(try_cast(ltrim(substr(trimmed(TEXT), 20), '+') || ':00' AS INTERVAL), '0 s')
        END""",
    "trimmed": f"trim(TEXT, {_WHITESPACE})",
}


def list_sql_queries() -> list[str]:
    """Return the sorted names of all queries that have a SQL file."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


@cache
def query_text(name: str) -> str:
    """Load a query's SQL and expand its parsing macros."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for macro, body in _PARSE_MACROS.items():
        call_pattern = rf"\b{macro}\(((?:[^()]|\([^()]*\))*)\)"
        sql = re.sub(
            call_pattern, lambda match, body=body: body.replace("TEXT", match[1]), sql
        )
    return sql


@cache
def prerequisites(name: str) -> tuple[str, ...]:
    """Return the direct and transitive dependencies of query ``name`` in topological order."""
    query_names, dependencies = list_sql_queries(), []
    for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", query_text(name)):
        if table in query_names and table not in dependencies:
            dependencies += [*prerequisites(table), table]
    return tuple(dict.fromkeys(dependencies))


def build_statement(name: str) -> str:
    """Build one statement for ``name`` over the source tables, with its dependencies as CTEs."""
    cte_names = (*prerequisites(name), name)
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{query_text(cte_name)})"
        for cte_name in cte_names
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
