"""Cost batches from lot allocations, and build the production and sales ledgers from movements.

A movement is one signed change of one lot or batch, with the columns ``move_type, step,
entered_at, item, purchase_id, batch_id, qty, cost`` and, for sales, the details of the line.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.activities import SALES, is_activity_step, step_activity, step_date
from lotbook.functions.amounts import to_amount
from lotbook.operators.finished_goods import SALE_DETAIL_COLUMNS
from lotbook.operators.ordering import number_by_period

_WAS_SOLD = is_activity_step(SALES, "taken_step")


def cost_batches(batches: DataFrame, lot_movements: DataFrame) -> DataFrame:
    """Add each batch's ``cost``: its components at lot cost, rounded half to even to the cent."""
    material_costs = (
        lot_movements.where("move_type = 'Consumption'")
        .groupBy("batch_id")
        .agg(expr("sum(-qty * cost) AS materials"))
    )
    return batches.join(material_costs, "batch_id", "left").selectExpr(
        "* EXCEPT (materials)",
        f"{to_amount('bround(coalesce(materials, 0), 2)')} AS cost",
    )


def batch_movements(batches: DataFrame) -> DataFrame:
    """Return costed batch movements: inbound when produced, outbound when sold or disassembled."""
    directions = "IF(taken_step IS NULL, array(false), array(false, true))"
    return batches.selectExpr("*", f"explode({directions}) AS is_out").selectExpr(
        f"IF(is_out, IF({_WAS_SOLD}, 'Sale', 'Cannibalized'), 'Production') AS move_type",
        "IF(is_out, taken_step, made_step) AS step",
        "IF(is_out, taken_at, entered_at) AS entered_at",
        "item",
        "bigint(NULL) AS purchase_id",
        "batch_id",
        f"{to_amount('IF(is_out, -1, 1)')} AS qty",
        "cost",
        "row_no",
        *SALE_DETAIL_COLUMNS,
    )


def production_lots(batches: DataFrame) -> DataFrame:
    """Return one row per costed batch, with its status: in stock, sold or disassembled."""
    return batches.selectExpr(
        "batch_id",
        "entered_at",
        f"{step_date('made_step')} AS made_date",
        "item",
        "cost",
        "1L AS qty",
        f"IF(taken_step IS NULL, 'Active', IF({_WAS_SOLD}, 'Exhausted', 'Cannibalized')) AS status",
    )


def production_ledger(movements: DataFrame) -> DataFrame:
    """Build the ledger of components consumed or returned, and units produced or disassembled."""
    return movements.where("move_type != 'Sale'").selectExpr(
        "batch_id",
        "entered_at",
        f"{step_date()} AS move_date",
        f"{step_activity()} AS activity",
        "item",
        "purchase_id",
        "move_type",
        "qty",
        f"{to_amount('coalesce(cost, 0)')} AS cost",
    )


def costed_sales(movements: DataFrame) -> DataFrame:
    """Return one row per sales line and allocated lot or batch, with that lot's unit cost."""
    return movements.where("move_type = 'Sale'").selectExpr(
        "row_no",
        "entered_at",
        "event_id",
        f"{step_date()} AS sales_date",
        "event_name",
        "item",
        "subcategory",
        "-qty AS qty",
        "purchase_id",
        "batch_id",
        "cost",
    )


def event_sales_ledger(sales: DataFrame, last_sales_id: int = 0) -> DataFrame:
    """Assign IDs to ``costed_sales`` by date, event name (nulls last), item, sheet row and lot."""
    sort_keys = [
        "event_name IS NULL",
        "event_name",
        "item",
        "row_no",
        "purchase_id",
        "batch_id",
    ]
    return number_by_period(
        sales, "sales_date", sort_keys, "sales_id", after=last_sales_id
    )
