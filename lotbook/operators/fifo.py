"""FIFO allocation of lots to stock issues, with returns and unfulfilled demand.

"First" means the lowest lot id on hand, not the oldest date: a purchase that is entered late has
a high id and an early date. Unfulfilled demand is lost, never backordered.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import LongType, StructField, StructType

from lotbook.functions.sql import exprs
from lotbook.operators.fifo_blocks import split_into_blocks
from lotbook.operators.fifo_queue import allocate_queues
from lotbook.operators.fifo_scan import FILL_COLUMNS, scan_events
from lotbook.operators.skew import Dimension
from lotbook.runtime import max_group_rows, stage, stage_with_metric

# An item is small if this many items of its size fit within the per-task row limit.
_SMALL_ITEMS_PER_TASK = 16


def allocate_lots(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Allocate each stock issue across lots in FIFO order.

    Args:
        receipts: ``item, step, lot_id, qty, cost``. Stock is available from its step onward,
            inclusive. A lot may be received more than once, always at the same cost.
        issues: ``item, step, seq, qty, return_step`` and any passthrough columns. An item's
            issues are filled by ``step``, then ``seq``. If set, ``return_step`` must be after
            ``step``; the full allocated quantity is then returned to the same lots.

    Returns:
        One row per issue and lot: the issue's columns, with ``qty`` as allocated from that lot,
        ``lot_id``, its ``cost``, and ``qty_before``, the quantity allocated from lower lot ids.
        The unfulfilled part of an issue is a row with a null ``lot_id``.

    Items must not be null. Quantities and costs are 64-bit integers, and quantities are
    positive.

    Small items are scanned directly, which takes one sort. A hot item, one above the per-task row
    limit, is split into independent blocks first. A large item that is a simple queue uses window
    functions, which avoids holding its open lots in memory. All paths give the same result.
    """
    inbound = receipts.selectExpr("item", "step", "lot_id AS seq", "qty", "cost")
    unioned = issues.selectExpr("*", "0L AS qty_before").unionByName(
        inbound, allowMissingColumns=True
    )
    events, event_count = stage_with_metric(unioned, "count(*)")
    limit = max_group_rows(events.sparkSession)
    if event_count <= limit:
        return _scan(events.selectExpr("*", "0L AS block"))

    # An item with returns is not a simple queue, and a count detects that without a sort.
    is_large = f"count(*) > {limit // _SMALL_ITEMS_PER_TASK}"
    flags = (
        f"count(*) > {limit} AS _is_busy",
        f"{is_large} AND count(return_step) = 0 AS queues",
    )
    item_flags = events.groupBy("item").agg(*exprs(*flags))
    routing = Dimension(item_flags.where("_is_busy OR queues"), "item")
    n_hot, n_large = routing.rows.selectExpr(
        "count_if(_is_busy)", "count_if(NOT _is_busy)"
    ).first()
    routed = routing.attach(events, "_is_busy")
    hot_events, large_events, other_events = (
        routed.where(f"_is_busy <=> {value}").drop("_is_busy")
        for value in ("true", "false", "NULL")
    )
    to_scan = other_events.selectExpr("*", "0L AS block")
    fills = []
    if n_large:
        queue_result = allocate_queues(large_events)
        to_scan = to_scan.unionByName(
            queue_result.other_events.selectExpr("*", "0L AS block")
        )
        fills.append(queue_result.fills)
    if n_hot:
        hot_df = stage(hot_events)
        blocks = split_into_blocks(
            hot_df.where("qty_before IS NULL"), hot_df.where("qty_before = 0")
        )
        to_scan = to_scan.unionByName(blocks.events)
        fills.append(blocks.fills)
    return reduce(DataFrame.unionByName, fills, _scan(to_scan))


def _scan(events: DataFrame) -> DataFrame:
    """Allocate within each item and block, in one shuffle. ``qty_before`` is null for receipts."""
    fields = [
        field for field in events.schema if field.name not in ("block", *FILL_COLUMNS)
    ]
    schema = StructType(
        [*fields, *(StructField(name, LongType()) for name in FILL_COLUMNS)]
    )
    return (
        events.repartition("item", "block")
        .sortWithinPartitions("item", "block", "step", isnotnull("qty_before"), "seq")
        .mapInArrow(partial(scan_events, kept=[field.name for field in fields]), schema)
    )
