"""Production output: every finished unit is a single-unit batch with its own id and cost."""

from pyspark.sql import DataFrame

from lotbook.activities import PRODUCTION, REWORK, step_activity, step_date
from lotbook.operators.catalogue import explode_components
from lotbook.operators.ordering import explode_range, number_by_period
from lotbook.operators.skew import Dimension
from lotbook.rules import DEFAULT_RULES, Rules

MAX_UNITS_PER_RUN = 256


def assign_batch_ids(
    orders: DataFrame, rework_orders: DataFrame, last_batch_id: int = 0
) -> DataFrame:
    """Assign one gap-free sequence of batch ids to the units of all production and rework orders.

    The result has one row per run: up to ``MAX_UNITS_PER_RUN`` consecutive ``units`` of an order,
    starting at ``first_batch_id``. Queues and allocations shuffle runs instead of single units.
    """
    common_cols = ("row_no", "entered_at", "style", "subcategory", "qty")
    produced = orders.selectExpr(
        f"{PRODUCTION.step('made_date')} AS step", "item", *common_cols
    )
    reworked = rework_orders.selectExpr(
        f"{REWORK.step()} AS step",
        "output_item AS item",
        *common_cols,
        "rework_id",
        "input_item",
    )
    all_orders = produced.where("qty > 0").unionByName(
        reworked, allowMissingColumns=True
    )
    runs = explode_range(
        all_orders, "0", f"(qty - 1) DIV {MAX_UNITS_PER_RUN}", "run"
    ).selectExpr(
        "* EXCEPT (qty, run)",
        f"run * {MAX_UNITS_PER_RUN} + 1 AS first_unit_no",
        f"least(qty - run * {MAX_UNITS_PER_RUN}, {MAX_UNITS_PER_RUN}) AS units",
    )
    sort_cols = ["row_no", "first_unit_no"]
    return number_by_period(
        runs, "step", sort_cols, "first_batch_id", last_batch_id, span="units"
    )


def explode_units(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per unit, with its ``batch_id`` and ``unit_no`` within the order."""
    return runs.selectExpr("*", "explode(sequence(0, units - 1)) AS unit").selectExpr(
        "* EXCEPT (first_batch_id, first_unit_no, units, unit)",
        "first_batch_id + unit AS batch_id",
        "first_unit_no + unit AS unit_no",
    )


def production_units(units: DataFrame) -> DataFrame:
    """Return the numbered units with their order's date and activity decoded from ``step``."""
    return units.selectExpr(
        "batch_id",
        f"{step_activity()} AS activity",
        "row_no",
        "unit_no",
        "entered_at",
        f"{step_date()} AS made_date",
        "item",
        "style",
        "subcategory",
    )


def component_demand(
    units: DataFrame, recipes: Dimension, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per produced unit and required component, regardless of available stock."""
    return explode_components(production_units(units), recipes, rules).selectExpr(
        "batch_id", "component", "made_date", "activity", "need AS qty"
    )
