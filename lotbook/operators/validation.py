"""Data quality checks that report invalid raw rows for sheet maintainers to correct."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lotbook.activities import (
    STOCK_COUNT,
    PRODUCTION,
    PURCHASE,
    REWORK,
    SALES,
    Activity,
)
from lotbook.functions.sql import identifier, literal
from lotbook.functions.text import trim_to_null, read_money, read_number, read_time
from lotbook.operators.sheets import is_after_opening, pack_cells
from lotbook.operators.skew import Dimension
from lotbook.operators.steps import union_activities
from lotbook.rules import DEFAULT_RULES, Rules
from lotbook.sources.schemas import WIDE_SHEETS
from lotbook.sources.tables import Sources

_BAD_CELL = f"{trim_to_null('cell.qty')} IS NOT NULL AND ({read_number('cell.qty')} >= 0) IS NOT TRUE"
_CELL_CHECKS = {
    "no_item": "exists(cells, cell -> cell.item IS NULL)",
    "bad_quantity": f"exists(cells, cell -> {_BAD_CELL})",
}
_CHECKS = {
    STOCK_COUNT: _CELL_CHECKS,
    PURCHASE: {
        "no_item": "item IS NULL",
        "bad_quantity": "(quantity_bought > 0) IS NOT TRUE",
        "bad_price": f"{read_money('price_each')} IS NULL",
        "bad_status": "(status IN ('Active', 'Exhausted')) IS NOT TRUE",
    },
    PRODUCTION: {
        "no_item": "item_made IS NULL",
        "bad_quantity": f"({read_number('qty_made')} >= 1) IS NOT TRUE",
        "no_style": f"{trim_to_null('style')} IS NULL",
    },
    REWORK: {
        "no_item": "input_item IS NULL OR output_item IS NULL",
        "bad_quantity": "(qty >= 1) IS NOT TRUE",
    },
    SALES: _CELL_CHECKS,
}
_MENTIONED_ITEMS = {
    STOCK_COUNT: "cells.item",
    PURCHASE: "array(item)",
    PRODUCTION: "array(item_made)",
    REWORK: "array(input_item, output_item)",
    SALES: "cells.item",
}


def failed_checks(rows: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Emit each row once per ``problem`` whose SQL predicate it matches, dropping valid rows."""
    problems = ", ".join(
        f"IF({predicate}, {literal(problem)}, '')"
        for problem, predicate in checks.items()
    )
    return rows.selectExpr(
        "*", f"explode(array_remove(array({problems}), '')) AS problem"
    )


def _pack_if_wide(sheet: DataFrame, activity: Activity) -> DataFrame:
    return pack_cells(sheet, activity) if activity.table in WIDE_SHEETS else sheet


def _failing_rows(
    activity: Activity, sheet: DataFrame, rules: Rules, items: Dimension | None
) -> DataFrame:
    rows = _pack_if_wide(sheet, activity).drop("email_address")
    raw_values = f"to_json(struct({', '.join(map(identifier, rows.columns))}))"
    checks = {
        "bad_date": f"{activity.raw_date} IS NULL",
        "before_opening": f"NOT {is_after_opening(activity.raw_date, rules)}",
        "bad_time": f"{read_time('entry_time')} IS NULL",
        **_CHECKS[activity],
    }
    if items and activity is REWORK:
        rows = items.attach(rows, "true AS _is_known", on="output_item", few=True)
        checks["unknown_output"] = "_is_known IS NULL"
    return failed_checks(rows, checks).selectExpr(
        f"{literal(activity.table)} AS source",
        f"{activity.id_column} AS row_id",
        "problem",
        f"{raw_values} AS raw_values",
        f"{activity.raw_step} AS step",
    )


def quarantine(
    sources: Sources, rules: Rules = DEFAULT_RULES, items: Dimension | None = None
) -> DataFrame:
    """Return one row per activity row and failed check, with its step and raw values as JSON.

    Email addresses are excluded from the raw values. If ``items`` is provided, rework requests
    whose output item is missing from the item master are also reported.
    """
    return union_activities(
        sources, lambda activity, sheet: _failing_rows(activity, sheet, rules, items)
    )


def rejected_records(rejects: DataFrame) -> DataFrame:
    """Convert ``Sources.rejects`` to the ``quarantine`` schema, with a null row id and step."""
    return rejects.selectExpr(
        "sheet AS source",
        "bigint(NULL) AS row_id",
        "outcome AS problem",
        "to_json(struct(file_id, record_no, text)) AS raw_values",
        "int(NULL) AS step",
    )


def item_mentions(sources: Sources) -> DataFrame:
    """Return one row per item reference in a sheet; ``step`` is null for unparseable dates."""

    def extract_mentions(activity: Activity, sheet: DataFrame) -> DataFrame:
        rows = _pack_if_wide(sheet, activity).selectExpr(
            f"{literal(activity.table)} AS source",
            f"{activity.id_column} AS row_id",
            f"{activity.raw_step} AS step",
            f"{_MENTIONED_ITEMS[activity]} AS items",
        )
        return rows.selectExpr("* EXCEPT (items)", "explode(items) AS item")

    return union_activities(sources, extract_mentions).where("item IS NOT NULL")
