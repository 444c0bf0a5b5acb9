"""Queries that analyse sales, costs and rework."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators.sheets import clean_purchases, positive_sales_lines
from lotbook.plans.ledgers import Ledgers
from lotbook.plans.posted import open_ledgers
from lotbook.reports import costs, rework, sales
from lotbook.sources.tables import Sources


def event_item_sales(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Return units sold and their FIFO cost per event and item."""
    return sales.event_item_sales(open_ledgers(spark, data_dir, books_dir).costed_sales)


def event_profit(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Compute each event's profit after expenses and cost of goods sold."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return sales.event_profit(*ledgers.gather("event_ledger", "costed_sales"))


def venue_ranking(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Return the top three venues by profit for each city and year."""
    return sales.venue_ranking(event_profit(spark, data_dir, books_dir))


def cost_of_sales_rollup(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Roll up units and cost of goods sold by month, category and subcategory, with subtotals."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return sales.cost_of_sales_rollup(ledgers.costed_sales, ledgers.items)


def item_abc_classes(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Assign items to ABC classes by cost of goods sold, to prioritize inventory control."""
    return sales.item_abc_classes(open_ledgers(spark, data_dir, books_dir).costed_sales)


def shelf_time_quantiles(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Compute quantiles of the time from production to sale, per product type."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return sales.shelf_time_quantiles(ledgers.fates, ledgers.items)


def distinct_items_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of items sold per city, by month and overall."""
    return sales.distinct_items_sold(
        positive_sales_lines(Sources.parquet(spark, data_dir)["sales_sheet"])
    )


def stock_value_rollforward(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Roll monthly stock value from opening, through purchases and cost of sales, to closing."""
    return costs.stock_value_rollforward(
        open_ledgers(spark, data_dir, books_dir).stock_entries
    )


def batch_cost_breakdown(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Break down each product's monthly material cost by component type."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return costs.batch_cost_breakdown(
        *ledgers.gather("fates", "lot_movements"), ledgers.items
    )


def lot_trace(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Trace each purchase lot through production and rework to its outcome, e.g. for a recall."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return costs.lot_trace(*ledgers.gather("purchases", "lot_movements", "fates"))


def heavy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return components with at least 1% of total material demand, as bulk purchase candidates."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    return costs.heavy_components(
        *ledgers.gather("production_orders", "rework_orders", "recipes")
    )


def purchase_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month trend in each item's mean purchase price."""
    purchases = clean_purchases(Sources.parquet(spark, data_dir)["purchase_log"])
    return costs.purchase_price_trend(purchases)


def purchase_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases a factor of five above or below the typical price, likely decimal errors."""
    return costs.purchase_price_outliers(
        Sources.parquet(spark, data_dir)["purchase_log"]
    )


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each invoice's stated subtotals against quantity times price."""
    return costs.invoice_reconciliation(
        Sources.parquet(spark, data_dir)["purchase_log"]
    )


def rework_cost_uplift(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Return the added material cost and the number of reworked units sold, per rework type."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return rework.rework_cost_uplift(
        *ledgers.gather("rework_ledger", "production_lots")
    )


def rework_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rework rows with an unknown or unchanged item, or a change of style or category."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    return rework.rework_rule_audit(ledgers.sources["rework_log"], ledgers.items)


def rework_chains(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Return the original unit and rework chain depth for each reworked unit."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return rework.rework_chains(ledgers.rework_ledger, ledgers.fates)


def rework_item_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs reachable through recorded reworks, with the shortest path length."""
    return rework.rework_item_paths(Ledgers.from_parquet(spark, data_dir).rework_orders)
