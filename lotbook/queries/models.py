"""Queries that fit models to the source sheets and generate predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotbook.functions.sql import literal
from lotbook.models import demand, prices, stock_levels
from lotbook.operators.sheets import positive_sales_lines
from lotbook.plans.ledgers import Ledgers
from lotbook.plans.posted import open_ledgers
from lotbook.queries.stock import YEAR_END
from lotbook.reports.replenishment import stock_per_item, with_target_level


def implied_selling_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the selling price per product type that best fits event revenue."""
    events, sales_lines = Ledgers.from_parquet(spark, data_dir).gather(
        "event_ledger", "sales_lines"
    )
    return prices.fit_implied_prices(prices.parse_event_revenue(events), sales_lines)


def event_takings_model(
    spark: SparkSession, data_dir: str, learn_through: date = date(2026, 6, 30)
) -> DataFrame:
    """Predict revenue from goods sold, for events after ``learn_through`` or missing revenue."""
    events, sales_lines = Ledgers.from_parquet(spark, data_dir).gather(
        "event_ledger", "sales_lines"
    )
    revenue = prices.parse_event_revenue(events)
    is_training_row = (
        f"(sales_date <= {literal(learn_through)} AND takings IS NOT NULL)"
    )
    fitted_prices = prices.fit_implied_prices(
        revenue.where(is_training_row), sales_lines, reweightings=2
    )
    return prices.predict_revenue(
        revenue.where(f"NOT {is_training_row}"), sales_lines, fitted_prices
    )


def style_demand_forecast(
    spark: SparkSession, data_dir: str, last_month: date = date(2026, 9, 1)
) -> DataFrame:
    """Return forecast and actual units per style for the three months after ``last_month``."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    sales_lines = positive_sales_lines(ledgers.sources["sales_sheet"])
    return demand.forecast_style_demand(sales_lines, ledgers.items, last_month)


def learned_stock_levels(
    spark: SparkSession,
    data_dir: str,
    as_of: date = YEAR_END,
    books_dir: str | None = None,
) -> DataFrame:
    """Return estimated and manually set stock levels per style and category, and per supply."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return with_target_level(
        stock_levels.estimate_stock_levels(_demand(ledgers), ledgers.items, as_of),
        ledgers.sources["stock_levels"],
        ledgers.sources["stock_exceptions"],
        "hand_set_level",
    )


def reorder_points(
    spark: SparkSession,
    data_dir: str,
    as_of: date = YEAR_END,
    books_dir: str | None = None,
) -> DataFrame:
    """Identify purchased items to reorder now to avoid a stockout within their lead time."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    purchased_items = ledgers.items.rows.where("stock_kind = 'purchased'")
    on_hand = stock_per_item(ledgers.balances, ledgers.items).join(
        purchased_items, "item", "left_semi"
    )
    lead_times = ledgers.sources["lead_times"]
    return stock_levels.reorder_points(_demand(ledgers), on_hand, lead_times, as_of)


def _demand(ledgers: Ledgers) -> DataFrame:
    input_dfs = ledgers.gather("run_movements", "stock_shortages", "count_adjustments")
    return stock_levels.item_demand(*input_dfs)
