"""Incremental merges, upserts and backfills for individual stored tables."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from lotbook.functions.amounts import total_amount
from lotbook.functions.sql import exprs, literal
from lotbook.operators.skew import stage_keys
from lotbook.operators.stock import IS_OPEN_ROW, STOCK_KEY
from lotbook.plans import layout
from lotbook.runtime import stage
from lotbook.sources.store import PARTITION, Change, TableStore, month_partition_expr

Combine = Callable[[DataFrame], DataFrame]

# The key column and mutable columns of each lot table.
LOT_TABLES = {
    "purchase_ledger": ("purchase_id", ("status", "qty_left")),
    "production_lots": ("batch_id", ("status",)),
}


def _distinct_periods(df: DataFrame, period_expr: str) -> list:
    """Collect the sorted distinct dates or months. The calendar bounds the result size."""
    return sorted(value for (value,) in df.selectExpr(period_expr).distinct().collect())


def is_in_expr(column: str, values: Sequence[date | str]) -> str:
    """Return a SQL ``IN`` predicate for ``column``, or ``false`` if ``values`` is empty."""
    return f"{column} IN ({', '.join(map(literal, values))})" if values else "false"


def merge_by_date(
    store: TableStore, table: str, updates: DataFrame, combine: Combine, date_col: str
) -> Change:
    """Build the change that merges ``updates`` into a table whose key includes ``date_col``.

    ``combine`` reduces rows to one per key, and must give the same result however its input is
    split. The table is partitioned by month; only the months in ``updates`` are read and rewritten.
    """
    if table not in store:
        return Change.overwrite(combine(updates), month_partition_expr(date_col))
    updates = stage(combine(updates))
    partition_filter = is_in_expr(
        PARTITION, _distinct_periods(updates, month_partition_expr(date_col))
    )
    return Change(
        combine(store.where(table, partition_filter).unionByName(updates)),
        partition_filter,
    )


def merge_by_key(
    store: TableStore,
    table: str,
    updates: DataFrame,
    combine: Combine,
    key_cols: Sequence[str],
    partition_by: str,
) -> Change:
    """Like ``merge_by_date``, for a table whose rows may move between partitions.

    Only partitions that contain a key from ``updates`` are rewritten. The keys are used only to
    find those partitions, so they are joined once.
    """
    if table not in store:
        return Change.overwrite(combine(updates), partition_by)
    updates = stage(combine(updates))
    partition_filter = is_in_expr(
        PARTITION, store.partitions_with(table, stage_keys(updates.select(*key_cols)))
    )
    return Change(
        combine(store.where(table, partition_filter).unionByName(updates)),
        partition_filter,
    )


def merge_stock_deltas(
    store: TableStore, load_id: str, movements: DataFrame
) -> TableStore:
    """Add stock movements to the per-lot balances in the ``stock`` table.

    The merge is idempotent: ``load_id`` is committed with the data, so replaying a load is a no-op.
    """
    applied_loads = store.notes.get("loads", [])
    if load_id in applied_loads:
        return store

    def aggregate_balances(df: DataFrame) -> DataFrame:
        agg_exprs = (f"{total_amount()} AS qty", "max(cost) AS cost")
        return df.groupBy(*STOCK_KEY).agg(
            *exprs(*agg_exprs, "max(last_run_id) AS last_run_id")
        )

    deltas = movements.selectExpr(*STOCK_KEY, "qty", "cost", "run_id AS last_run_id")
    partition_by = layout.status_partition_expr(
        IS_OPEN_ROW, layout.run_partition_expr("last_run_id")
    )
    change = merge_by_key(
        store, "stock", deltas, aggregate_balances, STOCK_KEY, partition_by
    )
    return store.publish({"stock": change}, loads=[*applied_loads, load_id])


def upsert_lots(store: TableStore, lot_tables: Mapping[str, DataFrame]) -> TableStore:
    """Upsert lots by id, updating only the mutable columns listed in ``LOT_TABLES``.

    Existing lots keep their other columns, including the entry time, and lots missing from the
    input are left unchanged. Only partitions that contain a changed lot are rewritten.
    """

    def upsert(table: str, lots: DataFrame) -> Change:
        if table not in store:
            return layout.overwrite_change(table, lots)
        key_col, mutable_cols = LOT_TABLES[table]
        stored_lots = store[table].selectExpr(key_col, "struct(*) AS old")
        is_unchanged = " AND ".join(
            f"old.{name} <=> new.{name}" for name in (key_col, *mutable_cols)
        )
        select_exprs = (
            f"{'new' if name in mutable_cols else 'coalesce(old, new)'}.{name} AS {name}"
            for name in lots.columns
        )
        joined = lots.selectExpr(key_col, "struct(*) AS new").join(
            stored_lots, key_col, "left"
        )
        changed_lots = stage(
            joined.where(f"NOT ({is_unchanged})").selectExpr(*select_exprs)
        )
        return Change(changed_lots, keys=stage_keys(changed_lots.select(key_col)))

    changes = {
        table: partial(upsert, table, lots) for table, lots in lot_tables.items()
    }
    return store.draft(changes).commit()


def lot_status_changes(before: TableStore, after: TableStore) -> DataFrame:
    """Label each lot and batch in ``after`` as inserted, updated or unchanged since ``before``."""

    def get_statuses(store: TableStore) -> DataFrame:
        lots = store["purchase_ledger"].selectExpr(
            "'purchase' AS lot_kind", "purchase_id AS lot_id", "item", "status"
        )
        batches = store["production_lots"].selectExpr(
            "'batch'", "batch_id", "item", "status"
        )
        return lots.union(batches)

    old_statuses = get_statuses(before).selectExpr(
        "lot_kind", "lot_id", "struct(status) AS old"
    )
    change_expr = (
        "IF(old IS NULL, 'inserted', IF(status <=> old.status, 'unchanged', 'updated'))"
    )
    return (
        get_statuses(after)
        .join(old_statuses, ["lot_kind", "lot_id"], "left")
        .selectExpr(
            "lot_kind",
            "lot_id",
            "item",
            "old.status AS old_status",
            "status",
            f"{change_expr} AS change",
        )
    )


def backfill_events(
    store: TableStore, events: DataFrame
) -> tuple[TableStore, list[date]]:
    """Backfill from ``events`` the sales dates that have missing rows in the stored event ledger.

    Returns the store and the backfilled dates. Each date is a partition; other partitions are not
    rewritten.
    """
    missing_events = events
    if "event_ledger" in store:
        missing_events = events.join(store["event_ledger"], "row_no", "left_anti")
    backfill_dates = _distinct_periods(missing_events, "sales_date")
    if backfill_dates or "event_ledger" not in store:
        backfill_df = events.where(is_in_expr("sales_date", backfill_dates))
        partition_filter = is_in_expr(
            PARTITION, [day.isoformat() for day in backfill_dates]
        )
        change = Change(
            backfill_df, partition_filter, partition_by="string(sales_date)"
        )
        store = store.publish({"event_ledger": change})
    return store, backfill_dates
