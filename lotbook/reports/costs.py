"""Material cost reports, from supplier invoices to month-end stock valuation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.activities import PURCHASE, SALES, is_activity_step, step_date
from lotbook.functions.amounts import VALUE, to_amount, total_amount, total_value
from lotbook.functions.sql import exprs, literal
from lotbook.functions.text import trim_to_null, read_money
from lotbook.operators.catalogue import explode_components
from lotbook.operators.ordering import OrderedGroups
from lotbook.operators.skew import Dimension, without_broadcast
from lotbook.rules import DEFAULT_RULES, Rules
from lotbook.runtime import stage

# Maps each cost breakdown column to the component subcategories it includes.
COST_PARTS = {
    "artwork": ("Print", "CStock"),
    "backboard": ("Backboard",),
    "sleeve": ("Sleeve",),
    "matting": ("Matting",),
    "frame": ("Frame",),
}


def stock_value_rollforward(entries: DataFrame) -> DataFrame:
    """Reconcile opening to closing stock value per month, including months with no activity.

    Production only turns components into units, so its net value is the rounding of batch costs.
    The unpartitioned windows run over monthly totals, at most one row per calendar month.
    """
    is_purchase = is_activity_step(PURCHASE)
    is_sale = is_activity_step(SALES)
    flows = {
        "purchased": f"IF({is_purchase}, value, 0)",
        "goods_sold": f"IF({is_sale}, -value, 0)",
        "rounding": f"IF({is_purchase} OR {is_sale}, 0, value)",
    }
    gap_fill_end = (
        "coalesce(add_months(lead(active) OVER (ORDER BY active), -1), active)"
    )
    net_change = "(purchased - goods_sold + rounding)"
    closing_value = f"sum({net_change}) OVER (ORDER BY month)"
    return (
        entries.groupBy("step")
        .agg(expr("sum(qty * cost) AS value"))
        .groupBy(expr(f"trunc({step_date()}, 'month') AS active"))
        .agg(
            *exprs(*(f"{total_value(flow)} AS {name}" for name, flow in flows.items()))
        )
        .selectExpr("*", f"{gap_fill_end} AS last_quiet")
        .selectExpr(
            "*", "explode(sequence(active, last_quiet, INTERVAL 1 MONTH)) AS month"
        )
        .selectExpr(
            "month", *(f"IF(month = active, {name}, 0) AS {name}" for name in flows)
        )
        .selectExpr(
            "month",
            f"CAST(CAST({closing_value} AS {VALUE}) - {net_change} AS {VALUE}) AS opening",
            *flows,
            f"CAST({closing_value} AS {VALUE}) AS closing",
        )
    )


def batch_cost_breakdown(
    batches: DataFrame, lot_movements: DataFrame, items: Dimension
) -> DataFrame:
    """Aggregate units and material cost, split by ``COST_PARTS``, per product and month made."""
    when_clauses = " ".join(
        f"WHEN subcategory IN ({', '.join(map(literal, subcategories))}) THEN '{part}'"
        for part, subcategories in COST_PARTS.items()
    )
    parts = (*COST_PARTS, "other_cost")
    consumed = lot_movements.where("move_type = 'Consumption'")
    costs = items.attach(consumed, f"CASE {when_clauses} END AS part").selectExpr(
        "batch_id", "coalesce(part, 'other_cost') AS part", "qty", "cost"
    )
    units = batches.selectExpr(
        "batch_id", "item", f"trunc({step_date('made_step')}, 'month') month"
    )
    # Skip per-batch pre-aggregation: a task that holds a common supply sees nearly every batch.
    df = units.join(without_broadcast(costs), "batch_id").unionByName(
        units, allowMissingColumns=True
    )
    totals = (total_value(f"IF(part = '{part}', -qty * cost, NULL)") for part in parts)
    return df.groupBy("item", "month").agg(
        expr("count_if(part IS NULL) AS units"),
        *(expr(total).alias(part) for part, total in zip(parts, totals)),
    )


def lot_trace(
    purchases: DataFrame, lot_movements: DataFrame, batches: DataFrame
) -> DataFrame:
    """Trace each purchase lot's usage and count the events that sold from it, e.g. for a recall."""
    resold = lot_movements.where("move_type = 'Sale'").selectExpr(
        "purchase_id", "-qty AS qty", "'resold' AS went", "row_no", "step AS sale_step"
    )
    intact_batches = batches.where(
        f"taken_step IS NULL OR {is_activity_step(SALES, 'taken_step')}"
    ).selectExpr(
        "batch_id",
        "IF(taken_step IS NULL, 'in_stocked_goods', 'in_sold_goods') AS went",
        "row_no",
        "taken_step AS sale_step",
    )
    consumed = (
        lot_movements.where("move_type = 'Consumption'")
        .selectExpr("batch_id", "purchase_id", "-qty AS qty")
        .join(intact_batches, "batch_id")
        .drop("batch_id")
    )
    usage_cols = ("resold", "in_sold_goods", "in_stocked_goods")
    lot_usage = (
        resold.unionByName(consumed)
        .groupBy("purchase_id")
        .agg(
            *exprs(
                *(f"sum(IF(went = '{name}', qty, 0)) AS {name}" for name in usage_cols),
                "count(DISTINCT row_no) AS events",
                f"{step_date('max(sale_step)')} AS last_sale_date",
            )
        )
    )
    return (
        purchases.where("status = 'Active' AND qty > 0")
        .join(lot_usage, "purchase_id", "left")
        .selectExpr(
            "purchase_id",
            "item",
            "qty",
            *(f"{to_amount(f'coalesce({name}, 0)')} AS {name}" for name in usage_cols),
            to_amount(f"qty - coalesce({' + '.join(usage_cols)}, 0)") + " AS on_shelf",
            "coalesce(events, 0) AS events",
            "last_sale_date",
        )
    )


def heavy_components(
    production_orders: DataFrame,
    rework_orders: DataFrame,
    recipes: Dimension,
    rules: Rules = DEFAULT_RULES,
    min_percent: int = 1,
) -> DataFrame:
    """Return components with at least ``min_percent`` of total material demand, counted exactly.

    Units are pre-aggregated by style and subcategory before exploding the bill of materials.
    """
    product_key = ("style", "subcategory")
    units = (
        production_orders.select(*product_key, "qty")
        .union(rework_orders.select(*product_key, "qty"))
        .groupBy(*product_key)
        .agg(expr("sum(qty) AS units"))
        .where("units > 0")
    )
    components = explode_components(units, recipes, rules)
    demand = stage(
        components.groupBy("component").agg(expr("sum(units * need) AS demand"))
    )
    with_total = demand.withColumn(
        "total_demand", demand.selectExpr("sum(demand)").scalar()
    )
    return with_total.where(f"demand * 100 >= total_demand * {min_percent:d}")


def purchase_price_trend(purchases: DataFrame) -> DataFrame:
    """Compute each item's monthly mean price and its ratio to the previous month with purchases."""
    previous_price = "lag(mean_price) OVER (PARTITION BY item ORDER BY month)"
    return (
        purchases.where("item IS NOT NULL AND qty > 0 AND cost IS NOT NULL")
        .groupBy(*exprs("item", "trunc(purchase_date, 'month') AS month"))
        .agg(*exprs(f"{total_amount()} AS qty", f"{total_value()} AS spend"))
        .selectExpr("*", "double(spend) / double(qty) AS mean_price")
        .selectExpr("*", f"try_divide(mean_price, {previous_price}) AS price_ratio")
    )


def purchase_price_outliers(
    purchase_log: DataFrame, factor: int = 5, min_purchases: int = 5
) -> DataFrame:
    """Return purchases priced at least ``factor`` times above or below their item's median.

    The exact lower median is derived from cumulative counts per distinct price, so no task has to
    sort all of an item's purchases.
    """
    priced_purchases = purchase_log.selectExpr(
        "purchase_id", "item", f"{read_money('price_each')} AS cost"
    ).where("item IS NOT NULL AND cost > 0")
    price_counts = stage(
        priced_purchases.groupBy("item", "cost").agg(expr("count(*) AS times"))
    )
    purchase_counts = price_counts.groupBy("item").agg(expr("sum(times) AS purchases"))
    medians = (
        OrderedGroups(price_counts, ["item"], ["cost"])
        .add_sums(cheaper="times")
        .rows.join(purchase_counts.where(f"purchases >= {min_purchases:d}"), "item")
        .where("(purchases + 1) DIV 2 BETWEEN cheaper + 1 AND cheaper + times")
        .selectExpr("item", "cost AS usual_cost")
    )
    return (
        Dimension(medians, "item")
        .attach(priced_purchases, "usual_cost")
        .where(f"cost >= usual_cost * {factor:d} OR cost * {factor:d} <= usual_cost")
        .select("purchase_id", "item", "cost", "usual_cost")
    )


def invoice_reconciliation(purchase_log: DataFrame) -> DataFrame:
    """Reconcile each invoice's subtotals with quantity times price and count mismatched lines."""
    lines = purchase_log.selectExpr(
        f"{trim_to_null('invoice')} AS invoice",
        f"{read_money('subtotal')} AS stated",
        f"quantity_bought * {read_money('price_each')} AS computed",
    )
    is_comparable = "stated IS NOT NULL AND computed IS NOT NULL"
    return lines.groupBy("invoice").agg(
        *exprs(
            "count(*) AS lines",
            f"count_if({is_comparable}) AS checked_lines",
            "count_if(abs(stated - computed) > 0.01) AS wrong_lines",
            f"{total_amount(f'IF({is_comparable}, stated, 0)')} AS stated",
            f"{total_value(f'IF({is_comparable}, computed, 0)')} AS computed",
        )
    )
