"""Replenishment reports: stock versus target levels, production, purchasing and buildable units."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.functions.amounts import to_amount, total_amount, total_value
from lotbook.functions.sql import exprs, literal
from lotbook.operators.catalogue import (
    ITEM_ATTRIBUTES,
    get_latest_records,
    explode_components,
)
from lotbook.operators.skew import Dimension
from lotbook.operators.stock import latest_counts
from lotbook.rules import DEFAULT_RULES, Rules

# Item master values that planning depends on, and labels for the per-style print subtotal rows.
PRINT_CATEGORY = "Print"
SUPPLIES_CATEGORY = "Supplies"
PRINT_ARTWORK = "Print"
CARD_ARTWORK = "CStock"
GREETING_CARD = "Card, Greeting"
PRINT_TOTAL = "SumPrint"
PRINT_TOTAL_SUFFIX = "-SumP"


def stock_per_item(balances: DataFrame, items: Dimension) -> DataFrame:
    """Aggregate lot balances into quantity, value and open lot count per item."""
    totals = balances.groupBy("item").agg(
        *exprs(
            f"{total_amount()} AS qty",
            f"{total_value()} AS value",
            "count_if(qty > 0 AND coalesce(purchase_id, batch_id) IS NOT NULL) AS open_lots",
        )
    )
    enriched = items.attach_to_totals(totals, *ITEM_ATTRIBUTES)
    return enriched.selectExpr("item", *ITEM_ATTRIBUTES, "qty", "value", "open_lots")


def style_print_totals(item_stock: DataFrame) -> DataFrame:
    """Append a subtotal row for each style's finished prints to the ``stock_per_item`` output.

    A print can be remounted or reframed, so prints are planned per style and not per item.
    """
    totals = (
        item_stock.where(
            f"category = '{PRINT_CATEGORY}' AND final_product AND style IS NOT NULL"
        )
        .groupBy("style", "category", "final_product")
        .agg(expr(f"{total_amount()} AS qty"))
        .selectExpr(
            "*",
            f"style || '{PRINT_TOTAL_SUFFIX}' AS item",
            "true AS is_total",
            f"'{PRINT_TOTAL}' AS subcategory",
            "false AS input_product",
        )
    )
    items = item_stock.selectExpr("item", "false AS is_total", *ITEM_ATTRIBUTES, "qty")
    return items.unionByName(totals)


def with_target_level(
    df: DataFrame, stock_levels: DataFrame, stock_exceptions: DataFrame, output_col: str
) -> DataFrame:
    """Add the target stock level: the (style, category) override, else the category's, else 0."""
    levels = Dimension(get_latest_records(stock_levels, "category"), "category")
    overrides = get_latest_records(stock_exceptions, "style", "category").selectExpr(
        "style", "category", "stock_level AS _exception"
    )
    joined = levels.attach(df, "reorder_stock_level").join(
        overrides, ["style", "category"], "left"
    )
    target_level = to_amount("coalesce(_exception, reorder_stock_level, 0)")
    return joined.selectExpr(*df.columns, f"{target_level} AS {output_col}")


def production_queue(
    stock: DataFrame,
    stock_levels: DataFrame,
    stock_exceptions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the target level, shortfall and production flag to the ``style_print_totals`` output.

    Individual prints have no target level, since it is set on their style's subtotal row.
    """
    planned_subcategories = (
        f"'{PRINT_TOTAL}', '{GREETING_CARD}', {literal(rules.resale_subcategory)}"
    )
    target_level = (
        f"IF(subcategory IN ({planned_subcategories}) OR input_product, wanted, NULL)"
    )
    shortfall = "IF(qty >= stock_level, 0, stock_level - qty)"
    is_manufactured = f"final_product AND category != {literal(rules.resale_category)}"
    return (
        with_target_level(stock, stock_levels, stock_exceptions, "wanted")
        .selectExpr(*stock.columns, f"{target_level} AS stock_level")
        .selectExpr(
            "*",
            f"{to_amount(shortfall)} AS shortfall",
            f"IF({is_manufactured}, qty < stock_level, NULL) AS queued",
        )
    )


def purchase_order(queue: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flag items to order: artwork for the ``production_queue`` and other goods below target."""
    artwork_subcategory = (
        f"IF(subcategory = '{PRINT_TOTAL}', '{PRINT_ARTWORK}', '{CARD_ARTWORK}')"
    )
    artwork_demand = (
        queue.where(f"queued AND subcategory IN ('{PRINT_TOTAL}', '{GREETING_CARD}')")
        .groupBy(*exprs("style", "category", f"{artwork_subcategory} AS subcategory"))
        .agg(expr("sum(shortfall) AS to_make"))
    )
    deficit = "to_make - (qty - stock_level)"
    order_qty = f"CASE WHEN to_make IS NULL THEN shortfall WHEN {deficit} < 0 THEN 0 ELSE {deficit} END"
    should_order = f"""CASE
        WHEN subcategory IN ('{PRINT_ARTWORK}', '{CARD_ARTWORK}') THEN {deficit} > 0
        WHEN category IN ('{SUPPLIES_CATEGORY}', {literal(rules.resale_category)})
            THEN qty < stock_level
    END"""
    return queue.join(
        artwork_demand, ["style", "category", "subcategory"], "left"
    ).selectExpr(
        "item",
        "is_total",
        "subcategory",
        "category",
        "qty",
        "stock_level",
        f"{to_amount(order_qty)} AS need",
        f"{should_order} AS to_order",
    )


def reorder_plan(
    item_stock: DataFrame, queue: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join the ``production_queue`` with the ``purchase_order`` and each item's stock value."""
    orders = purchase_order(queue, rules).select("item", "is_total", "need", "to_order")
    stock_values = item_stock.selectExpr("item", "false AS is_total", "value")
    join_keys = ["item", "is_total"]
    plan = queue.join(orders, join_keys).join(stock_values, join_keys, "left")
    metric_cols = (
        "qty",
        "value",
        "stock_level",
        "shortfall",
        "queued",
        "need",
        "to_order",
    )
    return plan.select(*join_keys, *metric_cols)


def buildable_units(
    items: DataFrame,
    recipes: Dimension,
    item_stock: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the units buildable from stock and the limiting component per manufactured item."""
    products = items.where("stock_kind = 'made'").select("item", "style", "subcategory")
    on_hand = item_stock.where("qty > 0").selectExpr(
        "item AS component", "bigint(qty) AS on_hand"
    )
    capacity = "struct(coalesce(on_hand, 0) DIV need AS buildable, component AS limiting_component)"
    limits = (
        Dimension(on_hand, "component")
        .attach(explode_components(products, recipes, rules), "on_hand")
        .groupBy("item")
        .agg(*exprs("count(*) AS components", f"min({capacity}) AS tightest"))
    )
    return products.join(limits, "item", "left").selectExpr(
        "item", "coalesce(components, 0) AS components", "tightest.*"
    )


def count_less_sales(
    count_lines: DataFrame, sales_lines: DataFrame, events: DataFrame
) -> DataFrame:
    """Estimate item stock without lot data: the latest count minus sales on or after that date."""
    daily_sales = sales_lines.groupBy("item", "sales_date").agg(expr("sum(qty) AS qty"))
    return (
        latest_counts(count_lines)
        .join(daily_sales, "item", "left")
        .groupBy("item", "count_date", "counted")
        .agg(expr(f"{total_amount('IF(sales_date >= count_date, qty, 0)')} AS sold"))
        .selectExpr("*", f"{to_amount('counted - sold')} AS qty")
        .withColumn("as_of", events.selectExpr("max(sales_date)").scalar())
    )
