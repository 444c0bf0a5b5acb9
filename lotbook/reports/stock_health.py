"""Stock health reports: stockouts, days of cover, aging, shrinkage and unlisted stock."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.activities import step_date
from lotbook.functions.amounts import to_amount, total_amount, total_value
from lotbook.functions.sql import exprs, literal
from lotbook.operators.skew import Dimension
from lotbook.operators.stock import IS_LISTED_LOT, LOT_COUNT, STOCK_KEY

_QTY = f"{total_amount()} AS qty"
_VALUE = f"{total_value()} AS value"


def stockout_spells(entries: DataFrame) -> DataFrame:
    """Return each item's stockout periods, from running out to restocking, by end-of-day balance.

    Entries are summed per day first, so the windows hold one row per item and calendar day.
    """
    item_window = "(PARTITION BY item ORDER BY day)"
    return (
        entries.groupBy(*exprs("item", f"{step_date()} AS day"))
        .agg(expr("sum(qty) AS change"))
        .selectExpr("item", "day", f"sum(change) OVER {item_window} > 0 AS in_stock")
        .selectExpr("*", f"lag(in_stock, 1, false) OVER {item_window} AS was_in_stock")
        .where("in_stock != was_in_stock")
        .selectExpr("*", f"lead(day) OVER {item_window} AS end_date")
        .where("NOT in_stock")
        .selectExpr(
            "item", "day AS start_date", "end_date", "datediff(end_date, day) AS days"
        )
    )


def stock_cover(
    item_stock: DataFrame, movements: DataFrame, as_of: date, window_days: int = 90
) -> DataFrame:
    """Compute days of cover per item, based on usage in the ``window_days`` ending on ``as_of``."""
    window_start = as_of - timedelta(days=window_days - 1)
    sold = "IF(move_type = 'Sale', -qty, 0)"
    consumed = "IF(move_type IN ('Consumption', 'Return to Stock'), -qty, 0)"
    usage = (
        movements.where(
            f"{step_date()} BETWEEN {literal(window_start)} AND {literal(as_of)}"
        )
        .groupBy("item")
        .agg(*exprs(f"sum({sold}) AS sold", f"sum({consumed}) AS consumed"))
    )
    cover_days = f"{window_days} * double(greatest(qty, 0)) / double(sold + consumed)"
    return (
        item_stock.join(usage, "item", "left")
        .selectExpr(
            "item",
            "qty",
            f"{to_amount('coalesce(sold, 0)')} AS sold",
            f"{to_amount('coalesce(consumed, 0)')} AS consumed",
        )
        .selectExpr("*", f"IF(sold + consumed > 0, {cover_days}, NULL) AS cover_days")
    )


def stock_aging(entries: DataFrame, items: Dimension, as_of: date) -> DataFrame:
    """Aggregate lots on hand by category, subcategory and age band (first receipt to ``as_of``)."""
    age = f"datediff({literal(as_of)}, {step_date('min(step)')}) AS age"
    age_band = """CASE
        WHEN age <= 30 THEN '0-30'
        WHEN age <= 90 THEN '31-90'
        WHEN age <= 180 THEN '91-180'
        WHEN age <= 365 THEN '181-365'
        ELSE '366+'
    END AS age_band"""
    lots = (
        entries.groupBy(*STOCK_KEY)
        .agg(*exprs(_QTY, "max(cost) AS cost", age))
        .where("qty > 0")
    )
    return (
        items.attach(lots, "category", "subcategory", "stock_kind")
        .where(IS_LISTED_LOT)
        .groupBy(*exprs("category", "subcategory", age_band))
        .agg(*exprs("count(*) AS lots", _QTY, _VALUE, "max(age) AS oldest_days"))
    )


def shrinkage_by_category(adjustments: DataFrame, items: Dimension) -> DataFrame:
    """Aggregate physical count shortages and overages by month and category."""
    return (
        items.attach(adjustments, "category")
        .groupBy(*exprs("trunc(count_date, 'month') AS month", "category"))
        .agg(
            *exprs(
                "count(*) AS counts",
                "count_if(variance = 0) AS exact_counts",
                f"{total_amount('greatest(-variance, 0)')} AS lost",
                f"{total_amount('greatest(variance, 0)')} AS found",
            )
        )
    )


def unlisted_stock(entries: DataFrame, items: Dimension) -> DataFrame:
    """Return stock of items missing from the item master or classed as neither bought nor made."""
    return (
        items.attach(entries, "stock_kind", "'unclassified' AS reason")
        .where("stock_kind IS NULL")
        .groupBy(*exprs("item", "coalesce(reason, 'unknown') AS reason"))
        .agg(*exprs(f"{LOT_COUNT} AS lots", _QTY, _VALUE))
    )
