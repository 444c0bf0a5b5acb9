"""Split the lot allocation of a heavily skewed item into independent blocks.

Draws consume the lowest lot ids first, so the balances of the lots up to any id do not depend on
higher lots. The demand they serve in a step can therefore be computed from per-step totals alone.
With lots grouped into blocks of consecutive ids, and each step's draws given cumulative offsets,
every block serves one contiguous range of each step's demand. A block and the draws within its
ranges then form a small, independent allocation problem.

Returns add a circular dependency: the quantity returned to a block depends on its earlier ranges.
Fixed-point iteration, starting with no returns, converges to the exact ranges. A return always
follows its draw, so everything before an item's first mismatched return is final, and the next
iteration processes only the unresolved items and steps. In practice the number of iterations is
the number of times the same stock is reused.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from lotbook.functions.sql import exprs
from lotbook.operators.ordering import (
    OrderedGroups,
    explode_range,
    preceding_rows_window,
)
from lotbook.runtime import run_in_parallel, max_group_rows, stage, stage_with_metric

_DRAWS_PER_BUCKET = 256
_BLOCKS_PER_TASK = 4

# Sum as a decimal because the total across lots can overflow a 64-bit integer.
_TOTAL_QTY = "sum(CAST(qty AS DECIMAL(20, 0)))"

# Even blocks contain many small lots. An odd block contains at most one large lot, so its draws
# need no scan. An item's last block has no lots and collects any unmet demand.
_NEEDS_SCAN = "(block & 1) = 0"

_CELL_KEYS = ("item", "step", "block")
_STEP_COLUMNS = ("asked", "bucket_width", "last_block")


class Blocks(NamedTuple):
    """Events that still need a scan, tagged with their ``block``, and fills already computed."""

    events: DataFrame
    fills: DataFrame


def split_into_blocks(receipts: DataFrame, draws: DataFrame) -> Blocks:
    """Split the receipts and draws of skewed items into blocks small enough to scan in one task.

    Receipts store their lot id in ``seq``. The broadcast tables have one row per skewed item.
    """
    demand, max_draws_per_step = stage_with_metric(
        _demand_per_step(draws), "max(draws)"
    )
    bucketed_draws, receipts = run_in_parallel(
        draws.sparkSession,
        lambda: _assign_draw_offsets(draws, demand, max_draws_per_step),
        lambda: _assign_blocks(receipts, demand),
    )
    returned_draws = bucketed_draws.where("return_step IS NOT NULL")
    returned_draws = stage(
        returned_draws.select(
            "item", "step", "bucket", "draw_from", "qty", "return_step"
        )
    )
    served_ranges = _resolve_served_ranges(
        _build_block_calendar(receipts, returned_draws, demand), returned_draws
    )

    large_lots = receipts.where(f"NOT {_NEEDS_SCAN}").selectExpr(
        "item", "block", "seq AS lot_id", "cost"
    )
    served_ranges = served_ranges.join(large_lots.distinct(), ["item", "block"], "left")
    segments = stage(
        _join_overlapping_ranges(
            bucketed_draws.drop("qty_before", "cost"), served_ranges
        )
    )
    events = segments.drop("lot_id").unionByName(receipts, allowMissingColumns=True)
    return Blocks(
        events.where(_NEEDS_SCAN), segments.where(f"NOT {_NEEDS_SCAN}").drop("block")
    )


def _demand_per_step(draws: DataFrame) -> DataFrame:
    """Aggregate demand (``asked``) by item and step, and add each item's range join bucket width."""
    totals = draws.groupBy("item", "step").agg(
        *exprs("count(*) AS draws", "sum(qty) AS asked")
    )
    item_window = "OVER (PARTITION BY item)"
    num_buckets = f"(sum(draws) {item_window} DIV {_DRAWS_PER_BUCKET} + 1)"
    return totals.selectExpr(
        "*", f"sum(asked) {item_window} DIV {num_buckets} AS bucket_width"
    )


def _explode_buckets(ranges: DataFrame, start: str, stop: str) -> DataFrame:
    """Explode each range into one row per ``bucket`` it overlaps within its step."""
    first = f"{start} DIV bucket_width"
    last = f"({stop} - 1) DIV bucket_width"
    return explode_range(ranges, first, last, "bucket")


def _assign_draw_offsets(
    draws: DataFrame, demand: DataFrame, max_draws_per_step: int
) -> DataFrame:
    """Add each draw's offset ``draw_from`` within its item and step, then explode by bucket."""
    step_groups = OrderedGroups(
        draws, ["item", "step"], ["seq"], at_most=max_draws_per_step
    )
    bucket_widths = broadcast(demand.select("item", "bucket_width").distinct())
    with_offsets = step_groups.add_sums(draw_from="qty").rows.join(
        bucket_widths, "item"
    )
    return stage(
        _explode_buckets(with_offsets, "draw_from", "draw_from + qty").drop(
            "bucket_width"
        )
    )


def _assign_blocks(receipts: DataFrame, demand: DataFrame) -> DataFrame:
    """Assign each receipt a ``block``, weighting lots by their estimated output row count.

    A lot's receipts are summed per step, so the number of steps bounds the collected array.
    """
    max_weight = max(max_group_rows(receipts.sparkSession) // _BLOCKS_PER_TASK, 1)
    draws_per_qty = expr("sum(draws / asked * draws) / sum(draws) AS draws_per_qty")
    weight = f"bigint(least(size(arrivals) + coalesce(qty * draws_per_qty, 0), {max_weight})) AS weight"
    arrivals = "collect_list(struct(step, qty)) AS arrivals"
    lots, lot_count = stage_with_metric(
        receipts.groupBy("item", "seq", "cost", "step")
        .agg(expr("sum(qty) AS qty"))
        .groupBy("item", "seq", "cost")
        .agg(*exprs(f"{_TOTAL_QTY} AS qty", arrivals))
        .join(broadcast(demand.groupBy("item").agg(draws_per_qty)), "item", "left")
        .selectExpr("item", "seq", "cost", "arrivals", weight),
        "count(*)",
    )
    ordered_lots = OrderedGroups(lots, ["item"], ["seq"], at_most=lot_count)
    block = (
        f"2 * (weight_before DIV {max_weight}) + int(weight = {max_weight}) AS block"
    )
    weighted_lots = ordered_lots.add_sums(weight_before="weight").rows
    return stage(
        weighted_lots.selectExpr("item", "seq", "cost", block, "inline(arrivals)")
    )


def _build_block_calendar(
    receipts: DataFrame, returned_draws: DataFrame, demand: DataFrame
) -> DataFrame:
    """Build one row per item, step and block, with demand (``asked``) and supply (``arrived``)."""
    arrived = expr(f"{_TOTAL_QTY} AS arrived")
    arrivals = stage(receipts.groupBy("item", "step", "block").agg(arrived))
    last_blocks = arrivals.groupBy("item").agg(
        expr("(max(block) + 1) | 1 AS last_block")
    )
    steps = (
        returned_draws.selectExpr("item", "return_step AS step")
        .union(arrivals.select("item", "step"))
        .distinct()
        .join(demand.drop("draws"), ["item", "step"], "full")
        .join(broadcast(last_blocks), "item", "left")
        .fillna({"last_block": 1, "asked": 0})
    )
    calendar = explode_range(steps, "0", "last_block", "block")
    return calendar.join(arrivals, list(_CELL_KEYS), "left").fillna({"arrived": 0})


def _with_stretches(calendar: DataFrame) -> DataFrame:
    """Add the range of each step's demand, ``served_from`` to ``served_to``, that a block serves.

    The cumulative unmet demand of a set of lots is the running maximum of cumulative demand minus
    cumulative supply. One window spans an item's blocks and the others span a block's steps, so
    every window partition holds only a small fraction of the item's rows.
    """
    lower_blocks = preceding_rows_window(["item", "step"], ["block"])
    earlier_steps = preceding_rows_window(["item", "block"], ["step"])
    running_window = "(PARTITION BY item, block ORDER BY step ROWS UNBOUNDED PRECEDING)"

    def build_served_expr(gap_col: str) -> str:
        return f"bigint(asked - greatest({gap_col} - greatest(max({gap_col}) OVER {earlier_steps}, 0), 0))"

    return (
        calendar.selectExpr("*", "arrived + returned AS supply")
        .selectExpr("*", f"coalesce(sum(supply) OVER {lower_blocks}, 0) AS below")
        .selectExpr(
            "*",
            f"sum(asked - below) OVER {running_window} AS gap_below",
            f"sum(asked - below - supply) OVER {running_window} AS gap_through",
        )
        .selectExpr(
            *calendar.columns,
            f"{build_served_expr('gap_below')} AS served_from",
            f"IF(block = last_block, asked, {build_served_expr('gap_through')}) AS served_to",
        )
    )


def _compute_served_ranges(grid: DataFrame) -> DataFrame:
    served = grid.where("served_from < served_to")
    return served.select(*_CELL_KEYS, "bucket_width", "served_from", "served_to")


def _resolve_served_ranges(calendar: DataFrame, returned_draws: DataFrame) -> DataFrame:
    """Iterate until the served ranges converge, crediting returns to their source blocks."""
    calendar = calendar.selectExpr("*", "0 AS returned")
    resolved_ranges = []
    while True:
        grid = stage(_with_stretches(calendar))
        returns = _join_overlapping_ranges(
            returned_draws, _compute_served_ranges(grid)
        ).selectExpr(
            "item", "return_step AS step", "block", "step AS drawn_step", "qty"
        )
        frontiers, unresolved_count = stage_with_metric(
            _find_first_mismatched_steps(grid, returns), "count(*)"
        )
        with_frontiers = grid.join(broadcast(frontiers), "item", "left")
        resolved_ranges.append(
            _compute_served_ranges(
                with_frontiers.where("(step >= frontier) IS NOT TRUE")
            )
        )
        if not unresolved_count:
            return reduce(DataFrame.union, resolved_ranges)
        calendar = _resume_from_frontiers(
            with_frontiers, returns.join(broadcast(frontiers), "item")
        )


def _find_first_mismatched_steps(grid: DataFrame, returns: DataFrame) -> DataFrame:
    """Find each item's ``frontier``: the first step where computed and assumed returns differ."""
    assumed = grid.where("returned != 0").selectExpr(*_CELL_KEYS, "-returned AS qty")
    diffs = (
        assumed.union(returns.select(*_CELL_KEYS, "qty"))
        .groupBy(*_CELL_KEYS)
        .sum("qty")
    )
    return (
        diffs.where("`sum(qty)` != 0")
        .groupBy("item")
        .agg(F.min("step").alias("frontier"))
    )


def _resume_from_frontiers(grid: DataFrame, returns: DataFrame) -> DataFrame:
    """Rebuild the calendar from each item's frontier, carrying block balances forward.

    Returns from resolved draws are final and count as ``arrived``. The rest are provisional and
    count as ``returned``.
    """
    is_resolved = "step < frontier"
    net_change = "arrived + returned - (served_to - served_from)"
    cells = grid.dropna(subset="frontier").selectExpr(
        "item",
        "greatest(step, frontier) AS step",
        "block",
        f"IF({is_resolved}, {net_change}, arrived) AS arrived",
        *(f"IF({is_resolved}, NULL, {name}) AS {name}" for name in _STEP_COLUMNS),
    )
    pending_returns = returns.where(f"NOT {is_resolved}").selectExpr(
        *_CELL_KEYS,
        "IF(drawn_step < frontier, qty, 0) AS arrived",
        "IF(drawn_step < frontier, 0, qty) AS returned",
    )
    supply_cols = ("arrived", "returned")
    supply_aggs = (
        f"CAST(coalesce(sum({name}), 0) AS DECIMAL(30, 0)) AS {name}"
        for name in supply_cols
    )
    step_aggs = (f"max({name}) AS {name}" for name in _STEP_COLUMNS)
    return (
        cells.unionByName(pending_returns, True)
        .groupBy(*_CELL_KEYS)
        .agg(*exprs(*supply_aggs, *step_aggs))
    )


def _join_overlapping_ranges(
    bucketed_draws: DataFrame, served_ranges: DataFrame
) -> DataFrame:
    """Range join draws to served ranges, keeping each overlap only in the bucket where it starts."""
    start = "greatest(draw_from, served_from)"
    stop = "least(draw_from + qty, served_to)"
    return (
        bucketed_draws.join(
            _explode_buckets(served_ranges, "served_from", "served_to"),
            ["item", "step", "bucket"],
        )
        .where(f"{start} < {stop} AND {start} DIV bucket_width = bucket")
        .selectExpr(
            "* EXCEPT (qty, bucket, bucket_width, draw_from, served_from, served_to)",
            f"{stop} - {start} AS qty",
            f"{start} - draw_from AS qty_before",
        )
    )
