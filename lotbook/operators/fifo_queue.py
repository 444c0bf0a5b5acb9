"""Lot allocation using window functions, for items whose stock is a simple FIFO queue.

When lot ids increase over time and there are no returns, lots are consumed in arrival order.
Running totals then give every lot and every draw a cumulative quantity range, and the allocation
is the overlap of those ranges.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from lotbook.operators.fifo_scan import FILL_COLUMNS
from lotbook.operators.ordering import preceding_rows_window

_IS_DRAW = "qty_before IS NOT NULL"
_PRECEDING_ROWS = preceding_rows_window(["item"], ["step", _IS_DRAW, "seq"])


class QueueAllocation(NamedTuple):
    """The ``fills`` for simple FIFO items, and the ``other_events`` still to be allocated."""

    fills: DataFrame
    other_events: DataFrame


def allocate_queues(events: DataFrame) -> QueueAllocation:
    """Allocate lots for the items that do not need a sequential scan.

    A receipt has a null ``qty_before`` and stores its lot id in ``seq``. Each item's events must
    fit in a single task.
    """
    is_in_order = f"{_IS_DRAW} OR (seq <= max(IF({_IS_DRAW}, NULL, seq)) OVER {_PRECEDING_ROWS}) IS NOT TRUE"
    item_window = "OVER (PARTITION BY item)"
    no_overflow = f"sum(double(qty)) {item_window} < pow(2, 62)"
    is_queue = (
        f"bool_and(in_turn AND return_step IS NULL) {item_window} AND {no_overflow}"
    )
    flagged = events.selectExpr("*", f"{is_in_order} AS in_turn").selectExpr(
        "* EXCEPT (in_turn)", f"{is_queue} AS is_queue"
    )
    queue_events, other_events = (
        flagged.where(cond).drop("is_queue") for cond in ("is_queue", "NOT is_queue")
    )
    return QueueAllocation(_match_draws_to_lots(queue_events), other_events)


def _match_draws_to_lots(events: DataFrame) -> DataFrame:
    """Match draws to lots by intersecting their cumulative quantity ranges.

    A segment starts wherever a lot or a draw starts, and ends as soon as either ends. Unmet
    demand before a draw is the running maximum of cumulative demand minus cumulative supply.
    """
    passthrough_cols = ", ".join(
        name for name in events.columns if name not in FILL_COLUMNS
    )
    prior_supply, prior_demand = (
        f"coalesce(sum(IF({cond}, qty, 0)) OVER {_PRECEDING_ROWS}, 0)"
        for cond in (f"NOT {_IS_DRAW}", _IS_DRAW)
    )
    unmet_demand = f"greatest(max(IF({_IS_DRAW}, asked + qty - supplied, 0)) OVER {_PRECEDING_ROWS}, 0)"
    ranges = (
        events.selectExpr(
            "*", f"{prior_supply} AS supplied", f"{prior_demand} AS asked"
        )
        .selectExpr("*", f"IF({_IS_DRAW}, asked - {unmet_demand}, supplied) AS start")
        .selectExpr(
            "item",
            "start",
            f"IF({_IS_DRAW}, NULL, struct(seq AS id, cost, start + qty AS stop)) AS lot",
            f"""IF({_IS_DRAW}, struct(
                struct({passthrough_cols}) AS columns, qty, start, least(start + qty, supplied) AS stop
            ), NULL) AS own""",
        )
    )
    running_window = (
        "OVER (PARTITION BY item ORDER BY start, lot IS NULL ROWS UNBOUNDED PRECEDING)"
    )
    forward_filled = ranges.selectExpr(
        "* EXCEPT (item, lot)",
        f"last(lot, true) {running_window} AS lot",
        f"last(IF(own.stop > start, own, NULL), true) {running_window} AS draw",
    )
    segments = """array(
        struct(draw.columns AS columns, lot.id AS lot_id, lot.cost AS cost,
            start - draw.start AS qty_before,
            IF(own.stop = start OR draw IS NULL, 0, least(lot.stop, draw.stop) - start) AS qty),
        struct(own.columns AS columns, NULL AS lot_id, NULL AS cost,
            own.stop - start AS qty_before, start + own.qty - own.stop AS qty))"""
    return (
        forward_filled.selectExpr(f"inline({segments})")
        .where("qty > 0")
        .select("columns.*", *FILL_COLUMNS)
    )
