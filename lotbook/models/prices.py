"""Selling prices per subcategory, inferred from event revenue because no sheet records them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from lotbook.functions.amounts import total_amount
from lotbook.functions.sql import exprs
from lotbook.functions.text import read_money
from lotbook.models.least_squares import fit_non_negative
from lotbook.operators.ordering import number_rows
from lotbook.operators.skew import Dimension
from lotbook.runtime import stage

# Wrapping the subcategory in a struct makes the join key null-safe.
_PRICE_KEY = "struct(subcategory) AS kind"


def parse_event_revenue(events: DataFrame) -> DataFrame:
    """Parse each event's revenue into ``takings``, which is null if it cannot be parsed."""
    return events.selectExpr(
        "row_no", "sales_date", f"{read_money('total_sales')} AS takings"
    )


def fit_implied_prices(
    revenue: DataFrame, sales_lines: DataFrame, reweightings: int = 0
) -> DataFrame:
    """Fit a non-negative ``price`` per subcategory by regressing ``revenue`` on units sold.

    The fit is by least squares; ``reweightings`` make it robust to mistyped revenue.
    """
    valid_revenue = revenue.where("takings IS NOT NULL").select("row_no", "takings")
    sales = stage(
        sales_lines.join(valid_revenue, "row_no")
        .groupBy(*exprs("row_no", "takings", _PRICE_KEY))
        .agg(expr("sum(qty) AS qty"))
    )
    totals = sales.groupBy("kind").agg(
        *exprs(f"{total_amount()} AS qty", "count(*) AS events")
    )
    features = Dimension(number_rows(totals, ["kind"], "feature", after=-1), "kind")
    training_df = stage(
        features.attach(sales, "feature")
        .groupBy("row_no", "takings")
        .agg(expr("collect_list(struct(feature, double(qty) AS value)) AS basket"))
        .selectExpr("double(takings) AS target", "basket.feature", "basket.value")
    )
    coefficients = fit_non_negative(training_df, features.rows.count(), reweightings)
    prices = revenue.sparkSession.createDataFrame(
        pa.table({"feature": np.arange(len(coefficients)), "price": coefficients})
    )
    return features.rows.join(prices, "feature").select(
        "kind.subcategory", "qty", "events", "price"
    )


def predict_revenue(
    revenue: DataFrame, sales_lines: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add each event's ``predicted`` revenue, using the mean price for unpriced subcategories."""
    price_dim = Dimension(prices.selectExpr(_PRICE_KEY, "price", "qty"), "kind")
    mean_price = price_dim.rows.selectExpr(
        "coalesce(try_divide(sum(price * qty), sum(qty)), 0)"
    )
    predictions = (
        price_dim.attach(sales_lines.selectExpr("row_no", "qty", _PRICE_KEY), "price")
        .withColumn("price", coalesce("price", mean_price.scalar()))
        .groupBy("row_no")
        .agg(expr("sum(qty * price) AS predicted"))
    )
    return revenue.join(predictions, "row_no", "left").fillna({"predicted": 0.0})
