"""Forecasting demand per style."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.functions.amounts import to_amount, total_amount
from lotbook.functions.sql import exprs, literal
from lotbook.operators.skew import Dimension
from lotbook.runtime import stage

# The weight of the latest month in each exponential smoother of the ensemble.
SMOOTHING_FACTORS = (0.1, 0.2, 0.3, 0.4, 0.5)


def _smoothed_level(alpha: float, months_back: int) -> str:
    """Build a SQL aggregate of a style's exponentially weighted monthly units ``months_back`` ago.

    Months without sales count as 0, from the style's first sale on.
    """
    weight = f"CAST({alpha} * pow({1 - alpha}D, age - {months_back}) AS DECIMAL(13,12))"
    total_weight = f"1 - pow({1 - alpha}D, max(age) - {months_back} + 1)"
    weighted_sum = f"double(sum(IF(age >= {months_back}, units * {weight}, NULL)))"
    return f"try_divide({weighted_sum}, {total_weight})"


def forecast_style_demand(
    sales_lines: DataFrame, items: Dimension, last_month: date, horizon: int = 3
) -> DataFrame:
    """Forecast each style's units for the ``horizon`` months after ``last_month``.

    The model is an ensemble of exponential smoothers with different smoothing factors, weighted
    by backtest accuracy over the last ``horizon`` observed months of all styles. Sales after
    ``last_month`` only populate the ``actual`` column.
    """
    origin = literal(last_month.replace(day=1))
    age = f"int(months_between({origin}, trunc(sales_date, 'month'))) AS age"
    monthly_sales = (
        items.attach(sales_lines, "style")
        .where("style IS NOT NULL")
        .groupBy(*exprs("style", age))
        .agg(expr(f"{total_amount()} AS units"))
    )

    def build_levels_expr(months_back: int) -> str:
        return f"array({', '.join(_smoothed_level(s, months_back) for s in SMOOTHING_FACTORS)})"

    def build_units_expr(ages: range) -> str:
        return f"array({', '.join(total_amount(f'IF(age = {a}, units, 0)') for a in ages)})"

    style_stats = stage(
        monthly_sales.groupBy("style")
        .agg(
            *exprs(
                "max(age) AS first_sale_age",
                f"{build_levels_expr(0)} AS levels",
                f"{build_levels_expr(horizon)} AS backtest_levels",
                f"{build_units_expr(range(horizon))} AS backtest_units",
                f"{build_units_expr(range(-1, -horizon - 1, -1))} AS later_units",
            )
        )
        .where("first_sale_age >= 0")
    )
    weights = _blend_weights(style_stats)
    blend_expr = " + ".join(
        f"{weight}D * levels[{n}]" for n, weight in enumerate(weights)
    )
    return style_stats.selectExpr(
        "*", "posexplode(later_units) AS (ahead, actual)"
    ).selectExpr(
        "style",
        f"add_months({origin}, ahead + 1) AS month",
        "actual",
        f"{blend_expr} AS forecast",
    )


def _blend_weights(style_stats: DataFrame) -> list[float]:
    """Return normalized weights that decrease with the square of each smoother's backtest error."""
    abs_errors = (
        to_amount(f"abs(backtest_levels[{n}] - units)")
        for n in range(len(SMOOTHING_FACTORS))
    )
    backtest = style_stats.selectExpr(
        "backtest_levels", "explode(backtest_units) AS units"
    )
    total_errors = backtest.selectExpr(*map(total_amount, abs_errors)).first()
    scores = [1 / (1 + float(error)) ** 2 for error in total_errors]
    return [score / sum(scores) for score in scores]
