"""Posting order and per-step fingerprints for change detection."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lotbook.activities import (
    ACTIVITIES,
    SALES,
    Activity,
    step_activity,
    step_date,
    step_priority,
)
from lotbook.functions.sql import exprs
from lotbook.operators.sheets import is_after_opening, pack_cells
from lotbook.rules import DEFAULT_RULES, Rules
from lotbook.runtime import run_in_parallel
from lotbook.sources.schemas import SOURCE_FIELDS, WIDE_SHEETS, column_names
from lotbook.sources.tables import Sources


def union_activities(
    sources: Sources, transform: Callable[[Activity, DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each of the five activity sheets and union the results."""
    activity_dfs = run_in_parallel(
        sources.spark,
        *(
            lambda activity=activity: transform(activity, sources[activity.table])
            for activity in ACTIVITIES
        ),
    )
    return reduce(DataFrame.unionByName, activity_dfs)


def row_hash(columns: Iterable[str]) -> str:
    """Return SQL for a null-aware hash that detects a value moving to an adjacent null column."""
    return f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in columns)})"


def _row_fingerprints(
    activity: Activity, sheet: DataFrame, keys: Mapping[str, str]
) -> DataFrame:
    """Compute each row's step and hash. Adding an empty sales item column changes no hashes."""
    fingerprint = row_hash(column_names(SOURCE_FIELDS[activity.table]))
    if activity.table in WIDE_SHEETS:
        sheet = pack_cells(sheet, activity)
        cells = (
            "filter(cells, cell -> cell.qty IS NOT NULL)"
            if activity is SALES
            else "cells"
        )
        hashes = f"sort_array(transform({cells}, cell -> {row_hash(['cell.item', 'cell.qty'])}))"
        fingerprint = f"xxhash64({row_hash(sheet.drop('cells').columns)}, {hashes})"
    columns = {**keys, "step": activity.raw_step, "fingerprint": fingerprint}
    return sheet.selectExpr(*(f"{expr} AS {name}" for name, expr in columns.items()))


def step_totals(sources: Sources, **keys: str) -> DataFrame:
    """Compute ``row_count`` and ``fingerprint`` per step; unparseable dates get a null step.

    ``keys`` are named SQL expressions used as additional grouping keys.
    """
    rows = union_activities(
        sources, lambda activity, sheet: _row_fingerprints(activity, sheet, keys)
    )
    return combine_step_totals(rows.selectExpr("*", "1L AS row_count"), *keys)


def combine_step_totals(partial_totals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial ``step_totals`` by ``keys`` and step."""
    aggregates = exprs(
        "sum(row_count) AS row_count", "bit_xor(fingerprint) AS fingerprint"
    )
    return partial_totals.groupBy(*keys, "step").agg(*aggregates)


def number_steps(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign a sequential ``run_id``, starting at 1, to the steps after the opening date.

    The unpartitioned window processes at most five rows per day.
    """
    steps = totals.where(is_after_opening(step_date(), rules))
    return steps.selectExpr("bigint(row_number() OVER (ORDER BY step)) AS run_id", "*")


def with_run_id(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the ``run_id`` of each row's step.

    ``steps`` is safe to broadcast because its size depends on the date range, not the data volume.
    """
    return rows.join(broadcast(steps.select("step", "run_id")), "step")


def posting_steps(steps: DataFrame) -> DataFrame:
    """Decode numbered steps into date, activity and priority columns."""
    return steps.selectExpr(
        "run_id",
        f"{step_date()} AS step_date",
        f"{step_activity()} AS activity",
        f"{step_priority()} AS priority",
        "row_count",
    )
