"""Incremental ledger computation that resumes from the stored books."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from lotbook.activities import STOCK_COUNT, PRODUCTION
from lotbook.operators import finished_goods, purchase_lots, stock
from lotbook.operators.skew import without_broadcast, stage_keys
from lotbook.plans import layout
from lotbook.plans.books import BooksBeforeCutoff
from lotbook.plans.ledgers import Ledgers
from lotbook.runtime import run_in_parallel, once, stage, stage_with_metric
from lotbook.sources.store import Change, filter_by_keys


def _union_keys(*key_dfs: DataFrame) -> DataFrame:
    return stage_keys(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), key_dfs)
    )


class IncrementalLedgers(Ledgers):
    """The part of ``full_ledgers`` from the cutoff of ``earlier`` on, computed from stored state.

    The state consists of the lots with remaining stock, the batches on hand, the highest ids, and
    the latest balance of each open stock row. ``changed_items`` holds the items whose master row
    was inserted, updated or deleted. Only lots and stock rows affected by rolled-back or new steps
    are rewritten.
    """

    def __init__(
        self,
        full_ledgers: Ledgers,
        earlier: BooksBeforeCutoff,
        changed_items: DataFrame | None,
    ):
        super().__init__(full_ledgers.sources.since(earlier.cut), full_ledgers.rules)
        self.items = full_ledgers.items
        self.recipes = full_ledgers.recipes
        self.steps = self.run_ids = full_ledgers.steps
        self._earlier = earlier
        self._changed_items = changed_items

    def change(self, table: str) -> Change:
        """Build the change that brings a stored ledger, lot table or stock table up to date."""
        if table in layout.APPEND_ONLY_TABLES:
            df, earlier = getattr(self, table), self._earlier
            rollback_filter = layout.posted_from(table, earlier.cut)
            change = (
                Change(df, rollback_filter) if earlier.is_rewound else Change.append(df)
            )
            return replace(change, is_spread=table in layout.DATE_SORTED_TABLES)
        partition_filter = self._in_play(table)
        match table:
            case "purchase_ledger":
                return Change(
                    self.purchase_ledger, partition_filter, self._touched_lots
                )
            case "production_lots":
                return Change(
                    self.production_lots, partition_filter, self._touched_batches
                )
            case "current_inventory":
                return Change(
                    self.current_inventory, partition_filter, self._touched_stock
                )
        not_superseded = f"(next_run_id <= {self._earlier.last_run_id}) IS NOT TRUE"
        return Change(
            self.inventory_history,
            f"{partition_filter} AND {not_superseded}",
            self._touched_stock,
        )

    @once
    def last_batch_id(self) -> int:
        """The highest batch id before the cutoff."""
        return self._earlier.last_id("production_ledger", "batch_id")

    @once
    def last_sales_id(self) -> int:
        """The highest sales id before the cutoff."""
        return self._earlier.last_id("event_sales_ledger", "sales_id")

    @once
    def lot_movements(self) -> DataFrame:
        """New lot draws and returns, including returns from batches produced before the cutoff."""
        returns, _ = self._carried_returns
        return super().lot_movements.unionByName(returns, allowMissingColumns=True)

    @once
    def batches(self) -> DataFrame:
        """New batches, plus carried-over batches at their stored cost."""
        stored_costs = self._carried_batches.selectExpr(
            "batch_id", "cost AS stored_cost"
        )
        return stage(
            self._costed_batches()
            .join(without_broadcast(stored_costs), "batch_id", "left")
            .selectExpr(
                "* EXCEPT (cost, stored_cost)", "coalesce(stored_cost, cost) AS cost"
            )
        )

    @once
    def movements(self) -> DataFrame:
        """Movements from the cutoff on, excluding the production of carried-over batches."""
        return super().movements.where(
            f"move_type != 'Production' OR batch_id > {self.last_batch_id}"
        )

    @property
    def run_movements(self) -> DataFrame:
        """Same as ``movements``, because stored rows do not record their production run."""
        return self.movements

    @once
    def purchase_ledger(self) -> DataFrame:
        """New lots, plus stored lots affected by a rolled-back or new movement."""
        stored_lots = self._earlier.rows(
            "purchase_ledger", self._in_play("purchase_ledger")
        )
        lots = filter_by_keys(stored_lots, self._touched_lots).unionByName(
            super()._lots_before_draws()
        )
        return purchase_lots.apply_lot_changes(lots, self.lot_movements)

    @once
    def production_lots(self) -> DataFrame:
        """New batches, plus stored batches affected by a rolled-back or new movement."""
        return filter_by_keys(super().production_lots, self._touched_batches)

    @once
    def count_adjustments(self) -> DataFrame:
        """Count adjustments from the cutoff on. ``book`` starts from the last adjusted balance."""
        count_lines, entries = self.gather("count_lines", "stock_entries")
        on_hand = self._balances(
            layout.active_partitions_filter(self._earlier.last_run_id)
        )
        opening_entries = on_hand.selectExpr(
            "item", f"{STOCK_COUNT.step('stock_date')} AS step", "qty"
        )
        return stock.count_adjustments(
            count_lines, entries.select(opening_entries.columns).union(opening_entries)
        )

    @once
    def opening_stock(self) -> DataFrame:
        """Balances of the affected stock rows at the cutoff. Changed items are reinitialized."""
        stored_balances = filter_by_keys(
            self._balances(self._in_play("inventory_history")), self._touched_stock
        )
        if self._changed_items is None:
            return stored_balances
        changed_stock = super().opening_stock.join(
            self._changed_keys, "item", "left_semi"
        )
        new_stock = filter_by_keys(
            changed_stock,
            without_broadcast(stored_balances.select(*stock.STOCK_KEY)),
            "left_anti",
        )
        delisted_items = self._changed_items.select("item").join(
            without_broadcast(changed_stock), "item", "left_anti"
        )
        return stored_balances.join(
            stage_keys(delisted_items), "item", "left_anti"
        ).unionByName(new_stock)

    @once
    def inventory_history(self) -> DataFrame:
        """History of the affected stock rows, starting at their last balance before the cutoff."""
        return stage(
            stock.inventory_history(self.opening_stock, self._stock_changes, self.steps)
        )

    @once
    def balances(self) -> DataFrame:
        """Closing balances of the affected stock rows."""
        return stock.latest_balances(self.inventory_history)

    def _in_play(self, table: str) -> str:
        """Return a SQL predicate for the partitions of a mutable table that may hold affected rows.

        A closed row changes only if a movement is rolled back, a teardown refills a depleted lot,
        or its item is updated.
        """
        if self._changed_items is not None and table != "production_lots":
            return "true"
        if table == "inventory_history":
            return layout.active_partitions_filter(self._earlier.last_run_id)
        _, return_count = self._carried_returns
        if return_count and not self._earlier.is_rewound:
            return layout.IN_REFILLABLE_PARTITIONS[table]
        return self._earlier.open_partitions

    def _balances(self, partition_filter: str) -> DataFrame:
        return stock.latest_balances(
            self._earlier.rows("inventory_history", partition_filter)
        )

    @once
    def _changed_keys(self) -> DataFrame:
        return stage_keys(self._changed_items.select("item"))

    @once
    def _touched_lots(self) -> DataFrame:
        new_keys = (
            df.select("purchase_id") for df in (self.lot_movements, self.purchases)
        )
        return _union_keys(self._earlier.undone_lots(), *new_keys)

    @once
    def _touched_batches(self) -> DataFrame:
        changed_batches = self.fates.where(
            f"batch_id > {self.last_batch_id} OR taken_step IS NOT NULL"
        )
        return _union_keys(
            self._earlier.undone_batches(), changed_batches.select("batch_id")
        )

    @once
    def _stock_changes(self) -> DataFrame:
        entries, adjustments = self.gather("stock_entries", "count_adjustments")
        return stage(stock.stock_changes(entries, adjustments, self.items))

    @once
    def _touched_stock(self) -> DataFrame:
        key_dfs = [
            self._earlier.undone_stock(),
            self._stock_changes.select(*stock.STOCK_KEY),
        ]
        if self._changed_items is not None:
            changed_item_stock = self._balances("true").join(
                self._changed_keys, "item", "left_semi"
            )
            key_dfs += [
                changed_item_stock.select(*stock.STOCK_KEY),
                self._changed_items.select("item"),
            ]
        return _union_keys(*key_dfs)

    @once
    def _carried_batches(self) -> DataFrame:
        batches = self._earlier.rows("production_lots", self._earlier.open_partitions)
        on_hand = batches.where("status = 'Active'")
        return stage(on_hand) if self._earlier.is_rewound else on_hand

    @once
    def _carried_returns(self) -> tuple[DataFrame, int]:
        """Returns from torn-down carried-over batches, per the stored ledger, and the row count."""
        outcomes, ledger, lots = run_in_parallel(
            self.spark,
            lambda: self.fates,
            lambda: self._earlier["production_ledger"],
            lambda: self._earlier.books["purchase_ledger"],
        )
        teardowns = finished_goods.filter_reworked(outcomes).selectExpr(
            "batch_id", "taken_step AS step", "taken_at AS entered_at"
        )
        teardowns, teardown_count = stage_with_metric(
            teardowns.where(f"batch_id <= {self.last_batch_id}"), "count(*)"
        )
        consumed = ledger.where(
            "move_type = 'Consumption'" if teardown_count else "false"
        ).selectExpr("batch_id", "item", "purchase_id", "-qty AS qty")
        if teardown_count:
            consumed = consumed.join(
                stage_keys(teardowns.select("batch_id")), "batch_id", "left_semi"
            )
        returns = (
            consumed.join(without_broadcast(teardowns), "batch_id")
            .join(without_broadcast(lots.select("purchase_id", "cost")), "purchase_id")
            .selectExpr("*", "'Return to Stock' AS move_type")
        )
        return (
            stage_with_metric(returns, "count(*)") if teardown_count else (returns, 0)
        )

    def _runs_on_offer(self) -> DataFrame:
        carried_runs = self._carried_batches.selectExpr(
            "batch_id AS first_batch_id",
            "qty AS units",
            f"{PRODUCTION.step('made_date')} AS step",
            "item",
            "entered_at",
        )
        return (
            super()._runs_on_offer().unionByName(carried_runs, allowMissingColumns=True)
        )

    def _lots_before_draws(self) -> DataFrame:
        stored_lots = self._earlier.rows(
            "purchase_ledger", self._earlier.open_partitions
        )
        return stored_lots.unionByName(super()._lots_before_draws())

    def _receipts(self) -> DataFrame:
        returns, _ = self._carried_returns
        return super()._receipts().unionByName(purchase_lots.to_receipts(returns))
