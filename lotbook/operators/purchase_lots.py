"""Allocate materials and resale goods from purchase lots, and maintain lot balances.

Receipts and draws store their quantities and costs as fixed-point integers (ticks).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.activities import (
    PURCHASE,
    SALES,
    is_activity_step,
    step_activity,
    step_date,
)
from lotbook.functions.amounts import to_amount, from_ticks, to_ticks
from lotbook.functions.sql import literal
from lotbook.operators.catalogue import explode_components
from lotbook.operators.fifo import allocate_lots
from lotbook.operators.finished_goods import SALE_DETAIL_COLUMNS, filter_reworked
from lotbook.operators.skew import Dimension, without_broadcast
from lotbook.rules import DEFAULT_RULES, Rules


def to_purchase_ledger(purchases: DataFrame) -> DataFrame:
    """Convert purchases to purchase ledger rows with their full quantity remaining."""
    return purchases.selectExpr("*", f"{to_amount('coalesce(qty, 0)')} AS qty_left")


def to_receipts(
    rows: DataFrame, step_expr: str = "step", qty_expr: str = "qty"
) -> DataFrame:
    """Convert rows that add stock to a purchase lot to the receipt schema used for allocation."""
    return rows.selectExpr(
        "item",
        f"{step_expr} AS step",
        "purchase_id AS lot_id",
        f"{to_ticks(qty_expr)} AS qty",
        f"{to_ticks('cost')} AS cost",
    )


def lot_receipts(lots: DataFrame) -> DataFrame:
    """Return the remaining balances of a purchase ledger's active lots as receipts to allocate."""
    available_lots = lots.where(
        "status = 'Active' AND qty_left > 0 AND item IS NOT NULL"
    )
    return to_receipts(available_lots, PURCHASE.step(), "qty_left")


def material_draws(
    runs: DataFrame,
    batch_outcomes: DataFrame,
    recipes: Dimension,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one draw per production run and component.

    A run with a torn-down unit is split into per-unit draws instead, so that exactly the
    materials that unit consumed are returned to their lots.
    """
    teardown_entry = "struct(batch_id, struct(taken_step, taken_at))"
    teardowns = (
        filter_reworked(batch_outcomes)
        .groupBy("first_batch_id")
        .agg(expr(f"map_from_entries(collect_list({teardown_entry})) AS teardowns"))
    )
    last_seq = "first_batch_id + IF(teardowns IS NULL, 0, units - 1)"
    split_runs = (
        runs.join(teardowns, "first_batch_id", "left")
        .selectExpr("*", f"explode(sequence(first_batch_id, {last_seq})) AS seq")
        .selectExpr(
            "step",
            "seq",
            "entered_at",
            "style",
            "subcategory",
            "IF(teardowns IS NULL, units, 1) AS units",
            "try_element_at(teardowns, seq) AS teardown",
        )
    )
    return explode_components(split_runs, recipes, rules).selectExpr(
        "component AS item",
        "step",
        "seq",
        f"{to_ticks('units * need')} AS qty",
        "teardown.taken_step AS return_step",
        f"{to_ticks('need')} AS need",
        "entered_at",
        "teardown.taken_at AS returned_at",
    )


def resale_draws(sales_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one draw per sales line of resale goods."""
    return sales_lines.where(
        f"subcategory = {literal(rules.resale_subcategory)}"
    ).selectExpr(
        "item",
        f"{SALES.step()} AS step",
        "row_no AS seq",
        f"{to_ticks('qty')} AS qty",
        f"{to_ticks('qty')} AS need",
        "entered_at",
        *SALE_DETAIL_COLUMNS,
    )


def draw_lots(
    receipts: DataFrame, materials: DataFrame, resales: DataFrame
) -> DataFrame:
    """Allocate material and resale draws against one shared balance per lot.

    The result has one row per lot and ``ref_id``, which is the first batch id of a run or a sales
    ``row_no``. Shortages appear as rows with a null ``purchase_id``.
    """
    fills = allocate_lots(
        receipts, materials.unionByName(resales, allowMissingColumns=True)
    )
    return fills.selectExpr(
        "* EXCEPT (seq, lot_id, qty, cost)",
        "qty_before + qty AS qty_after",
        f"{from_ticks('cost')} AS cost",
        "seq AS ref_id",
        "lot_id AS purchase_id",
        f"{from_ticks('qty')} AS qty",
    )


def draws_per_unit(run_draws: DataFrame) -> DataFrame:
    """Split each run's ``draw_lots`` allocations by unit; ``ref_id`` becomes the unit's batch id."""
    unit_offsets = "sequence(qty_before DIV need, (qty_after - 1) DIV need)"
    unit_qty = "least(qty_after, (unit + 1) * need) - greatest(qty_before, unit * need)"
    return run_draws.selectExpr("*", f"explode({unit_offsets}) AS unit").selectExpr(
        "* EXCEPT (ref_id, unit, purchase_id, qty, qty_before, qty_after)",
        "ref_id + unit AS ref_id",
        "purchase_id",
        f"{from_ticks(unit_qty)} AS qty",
    )


def lot_movements(lot_draws: DataFrame) -> DataFrame:
    """Build signed purchase lot movements: one per draw and one per return to stock."""
    return_flags = "IF(return_step IS NULL, array(false), array(false, true))"
    is_sale = is_activity_step(SALES)
    return (
        lot_draws.where("purchase_id IS NOT NULL")
        .selectExpr("*", f"explode({return_flags}) AS is_return")
        .selectExpr(
            f"IF(is_return, 'Return to Stock', IF({is_sale}, 'Sale', 'Consumption')) AS move_type",
            "IF(is_return, return_step, step) AS step",
            "IF(is_return, returned_at, entered_at) AS entered_at",
            "item",
            "purchase_id",
            f"IF({is_sale}, NULL, ref_id) AS batch_id",
            "IF(is_return, qty, -qty) AS qty",
            "cost",
            f"IF({is_sale}, ref_id, NULL) AS row_no",
            *SALE_DETAIL_COLUMNS,
        )
    )


def purchase_lot_movements(movements: DataFrame) -> DataFrame:
    """Return ``lot_movements`` with their date, and their batch id or sales row as ``ref_id``."""
    return movements.selectExpr(
        "move_type",
        "coalesce(batch_id, row_no) AS ref_id",
        "purchase_id",
        "item",
        f"{step_date()} AS move_date",
        "qty",
        "cost",
    )


def lot_shortages(lot_draws: DataFrame) -> DataFrame:
    """Return the components and resale lines with insufficient stock."""
    return lot_draws.where("purchase_id IS NULL").selectExpr(
        f"IF({is_activity_step(SALES)}, 'resale', 'material') AS kind",
        "ref_id",
        "item",
        f"{step_date()} AS short_date",
        f"{from_ticks('need')} AS wanted",
        "qty AS missing",
        f"{step_activity()} AS activity",
    )


def apply_lot_changes(lots: DataFrame, changes: DataFrame) -> DataFrame:
    """Add signed ``changes`` (``purchase_id, qty``) to a purchase ledger and update its statuses.

    Only lots that were received as active can have movements. Such a lot is exhausted while it is
    empty, and active again once a return or a reversed draw restocks it. Other statuses are kept
    as entered.
    """
    net_changes = changes.groupBy("purchase_id").agg(expr("sum(qty) AS moved"))
    new_balance = to_amount("qty_left + coalesce(moved, 0)")
    status = f"""CASE
        WHEN status = 'Active' OR moved IS NOT NULL THEN IF({new_balance} > 0, 'Active', 'Exhausted')
        ELSE status
    END"""
    return lots.join(without_broadcast(net_changes), "purchase_id", "left").selectExpr(
        "* EXCEPT (status, qty_left, moved)",
        f"{status} AS status",
        f"{new_balance} AS qty_left",
    )


def filter_resale_items(
    rows: DataFrame, items: Dimension, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows whose ``item`` is a resale item, with its ``subcategory`` added."""
    is_resale = f"subcategory = {literal(rules.resale_subcategory)}"
    return items.attach(rows, "subcategory").where(is_resale)


def resale_fifo(receipts: DataFrame, resales: DataFrame) -> DataFrame:
    """Allocate resale lines to purchase lots, ignoring consumption by production."""
    draws = resales.selectExpr("item", "step", "seq", "qty", "int(NULL) AS return_step")
    return allocate_lots(receipts, draws).selectExpr(
        "seq AS row_no",
        "item",
        "lot_id AS purchase_id",
        f"{step_date()} AS sales_date",
        f"{from_ticks('qty')} AS qty",
        f"{from_ticks('cost')} AS cost",
    )
