"""Target stock levels and reorder points, estimated from historical demand."""

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame

from lotbook.activities import step_date
from lotbook.functions.amounts import to_amount, total_amount
from lotbook.functions.sql import exprs, literal
from lotbook.operators.catalogue import get_latest_records
from lotbook.operators.skew import Dimension
from lotbook.runtime import stage

_TOTALS = ("demand", "missing", "lost")


def item_demand(
    movements: DataFrame, shortages: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Return demand records by ``item`` and ``day``: sales, production usage and shrinkage.

    Of that ``demand``, ``missing`` is unfulfilled and ``lost`` is shrinkage found at a physical
    count. Counting only fulfilled demand would underestimate demand for out-of-stock items.
    """
    fulfilled = movements.where("move_type IN ('Sale', 'Consumption')").selectExpr(
        "item", f"{step_date()} AS day", "-qty AS demand", "0 AS missing", "0 AS lost"
    )
    unfulfilled = shortages.where("kind != 'teardown'").selectExpr(
        "item", "short_date", "missing AS demand", "missing", "0"
    )
    shrinkage = adjustments.where("variance < 0").selectExpr(
        "item", "count_date", "-variance AS demand", "0", "-variance"
    )
    return fulfilled.union(unfulfilled).union(shrinkage)


def _period_statistics(
    demand: DataFrame,
    keys: list[str],
    as_of: date,
    period_days: int,
    half_life_days: int,
) -> DataFrame:
    """Compute each key's totals and the ``mean`` and ``variance`` of its demand per period.

    Includes every period from the first demand of any key up to ``as_of``, even empty ones, with a
    weight that halves every ``half_life_days``.
    """
    age = f"datediff({literal(as_of)}, day) DIV {period_days:d} AS age"
    sums = [f"{total_amount(name)} AS {name}" for name in _TOTALS]
    history = demand.where(f"day <= {literal(as_of)}")
    periods = stage(history.groupBy(*exprs(*keys, age)).agg(*exprs(*sums)))
    max_age = periods.selectExpr("max(age)").first()[0] or 0

    decay = 0.5 ** (period_days / half_life_days)
    weight = f"pow({decay!r}D, age) * {(1 - decay) / (1 - decay ** (max_age + 1))!r}D"
    mean = f"sum({weight} * demand)"
    # Sparse sales underestimate the variance, so floor it at the Poisson variance (the mean).
    variance = f"greatest(sum({weight} * demand * demand) - {mean} * {mean}, {mean})"
    return periods.groupBy(*keys).agg(
        *exprs(*sums, f"{mean} AS mean", f"{variance} AS variance")
    )


def _required_stock(periods: str, service_level: float) -> str:
    """Build SQL for the whole units needed to cover ``periods`` of demand at ``service_level``."""
    safety_stock = (
        f"{NormalDist().inv_cdf(service_level)!r}D * sqrt(variance * {periods})"
    )
    return f"greatest(ceil(round(mean * {periods} + {safety_stock}, 6)), 0)"


def estimate_stock_levels(
    demand: DataFrame,
    items: Dimension,
    as_of: date,
    restock_days: int = 14,
    half_life_days: int = 91,
    service_level: float = 0.95,
) -> DataFrame:
    """Estimate the stock needed to cover one replenishment cycle at ``service_level``.

    Every style and category in the item master gets a level, 0 if it has no demand. That level
    applies to both its products and its artwork, so it is the higher of the two requirements. Every
    ``item`` without a style, such as a supply, gets its own level. A row with null style and item
    holds the category's default for new items: the median of its levels.
    """
    key_exprs = ("style", "category", "IF(style IS NULL, item, NULL) AS item")
    enriched = items.attach(demand, "style", "category", "input_product").selectExpr(
        *key_exprs, "input_product <=> true AS is_input", "day", *_TOTALS
    )
    keys = ["style", "category", "item"]
    stats = _period_statistics(
        enriched, [*keys, "is_input"], as_of, restock_days, half_life_days
    )
    totals = [f"{total_amount(name)} AS {name}" for name in _TOTALS]
    level = to_amount(f"max({_required_stock('1', service_level)})")
    levels = stage(
        stats.unionByName(items.rows.selectExpr(*key_exprs), allowMissingColumns=True)
        .where("category IS NOT NULL")
        .groupBy(*keys)
        .agg(*exprs(*totals, f"{level} AS stock_level"))
    )
    median = "percentile_approx(stock_level, 0.5) AS stock_level"
    defaults = levels.groupBy("category").agg(*exprs(*totals, median))
    return levels.unionByName(defaults, allowMissingColumns=True)


def reorder_points(
    demand: DataFrame,
    item_stock: DataFrame,
    lead_times: DataFrame,
    as_of: date,
    default_lead_days: int = 14,
    half_life_days: int = 91,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute the stock needed to cover lead-time demand for each item in ``item_stock``.

    Uses each item's latest quote. If there is none, or its lead time is not positive,
    ``default_lead_days`` is used and ``is_quoted`` is false.
    """
    weekly_stats = _period_statistics(demand, ["item"], as_of, 7, half_life_days)
    return (
        item_stock.join(get_latest_records(lead_times, "item"), "item", "left")
        .join(weekly_stats, "item", "left")
        .selectExpr(
            "* EXCEPT (lead_days)",
            "(lead_days > 0) IS TRUE AS is_quoted",
            f"IF(lead_days > 0, lead_days, {default_lead_days:d}) AS lead_days",
        )
        .selectExpr(
            "item",
            "supplier",
            "lead_days",
            "is_quoted",
            f"{to_amount('coalesce(mean, 0)')} AS weekly_demand",
            f"{to_amount(_required_stock('lead_days / 7', service_level))} AS reorder_point",
            "qty",
        )
        .selectExpr("*", "qty < reorder_point AS order_now")
    )
