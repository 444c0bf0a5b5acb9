"""Incrementally update the cost of resold goods from the purchase and sales streams."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotbook.activities import STOCK_COUNT, PURCHASE, SALES, is_activity_step, step_date
from lotbook.functions.amounts import to_ticks, total_amount, total_value
from lotbook.functions.sql import exprs
from lotbook.operators import purchase_lots, sheets
from lotbook.operators.skew import Dimension, stage_keys
from lotbook.rules import DEFAULT_RULES, Rules
from lotbook.runtime import stage
from lotbook.sources.store import (
    PARTITION,
    Change,
    TableStore,
    month_partition_expr,
    filter_by_keys,
)
from lotbook.sources.tables import Sources
from lotbook.streaming.runner import batch_sources, combined_stream, maintain_tables

_LOT_COLUMNS = ("item", "lot_id", "cost")
_ITEM_HASH_PARTITION = "string(pmod(xxhash64(item), 16))"


def monthly_resale_costs(allocations: DataFrame) -> DataFrame:
    """Aggregate resale allocations by item and month into allocated quantity, value and shortage."""
    return allocations.groupBy(
        *exprs("item", "trunc(sales_date, 'month') AS month")
    ).agg(
        *exprs(
            f"{total_amount('IF(purchase_id IS NULL, 0, qty)')} AS qty",
            f"{total_value()} AS value",
            f"{total_amount('IF(purchase_id IS NULL, qty, 0)')} AS missing",
        )
    )


def start_resale_costs_stream(
    purchases: DataFrame,
    sales: DataFrame,
    items: Dimension,
    path: str,
    rules: Rules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``resale_costs`` per item and month.

    A late-arriving row can change the lot allocation of every later sale of its item, so costs for
    the items in a micro-batch are recomputed from the batch's earliest month onward. Opening lot
    balances are derived from ``open_lots`` by reversing ``lot_changes`` for those months, and
    events are replayed from ``resale_events``. Earlier months are neither read nor written.
    """

    def build_changes(store: TableStore, batch_df: DataFrame) -> dict[str, Change]:
        events = purchase_lots.filter_resale_items(
            _to_stock_events(batch_sources(batch_df), rules), items, rules
        )
        return _recompute_costs(store, stage(events.drop("subcategory")))

    stream_df = combined_stream({PURCHASE.table: purchases, SALES.table: sales})
    return maintain_tables(stream_df, path, build_changes, trigger_interval)


def _to_stock_events(sources: Sources, rules: Rules) -> DataFrame:
    """Convert purchases to lot receipts and sales lines to stock issues with a null ``lot_id``."""
    lots = purchase_lots.to_purchase_ledger(
        sheets.clean_purchases(sources[PURCHASE.table], rules)
    )
    sales_lines = sheets.positive_sales_lines(sources[SALES.table], rules).selectExpr(
        "item", f"{SALES.step()} AS step", "row_no AS seq", f"{to_ticks('qty')} AS qty"
    )
    return purchase_lots.lot_receipts(lots).unionByName(
        sales_lines, allowMissingColumns=True
    )


def _balances(*deltas: DataFrame, by: Sequence[str] = _LOT_COLUMNS) -> DataFrame:
    """Sum the signed lot quantities in ``deltas`` per ``by`` key and drop zero balances."""
    combined_df = reduce(DataFrame.union, (df.select(*by, "qty") for df in deltas))
    return combined_df.groupBy(*by).agg(*exprs("sum(qty) AS qty")).where("qty != 0")


def _recompute_costs(store: TableStore, new_events: DataFrame) -> dict[str, Change]:
    """Recompute costs for the items in ``new_events`` and return the changes to all four tables."""
    first_step, first_month = new_events.selectExpr(
        "min(step)", month_partition_expr(f"min({step_date()})")
    ).first()
    replay_filter = f"{PARTITION} >= '{first_month}'"
    affected_keys = stage_keys(new_events.select("item"))
    events = new_events
    opening_lots = new_events.limit(0)
    if "resale_events" in store and first_step is not None:
        changes_to_reverse = filter_by_keys(
            store.where("lot_changes", replay_filter), affected_keys
        )
        on_hand = filter_by_keys(store["open_lots"], affected_keys)
        opening_lots = stage(
            _balances(
                on_hand, changes_to_reverse.selectExpr(*_LOT_COLUMNS, "-qty AS qty")
            )
        )
        opening_step = STOCK_COUNT.step(f"DATE'{first_month}-01'")
        events = (
            filter_by_keys(store.where("resale_events", replay_filter), affected_keys)
            .unionByName(new_events)
            .unionByName(
                opening_lots.selectExpr("*", f"{opening_step} AS step"),
                allowMissingColumns=True,
            )
        )

    receipts = events.where("lot_id IS NOT NULL")
    allocations = stage(
        purchase_lots.resale_fifo(receipts, events.where("lot_id IS NULL"))
    )
    inflows = receipts.where(is_activity_step(PURCHASE)).selectExpr(
        "*", f"{month_partition_expr(step_date())} month"
    )
    outflows = allocations.where("purchase_id IS NOT NULL").selectExpr(
        "item",
        "purchase_id AS lot_id",
        f"{to_ticks('cost')} AS cost",
        f"-{to_ticks('qty')} AS qty",
        f"{month_partition_expr('sales_date')} AS month",
    )
    lot_changes = _balances(inflows, outflows, by=(*_LOT_COLUMNS, "month"))
    costs = monthly_resale_costs(allocations)
    return {
        "resale_events": Change.append(new_events, month_partition_expr(step_date())),
        "lot_changes": Change(lot_changes, replay_filter, affected_keys, "month"),
        "open_lots": Change(
            _balances(opening_lots, inflows, outflows),
            keys=affected_keys,
            partition_by=_ITEM_HASH_PARTITION,
        ),
        "resale_costs": Change(
            costs, replay_filter, affected_keys, month_partition_expr("month")
        ),
    }
