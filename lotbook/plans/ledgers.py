"""Derive all ledgers from the source sheets.

The full history is processed in a fixed sequence of stages, with no loop over dates: assign ids to
produced units, allocate them to sales and teardowns, draw from purchase lots, cost the batches, and
aggregate the resulting movements into stock balances.
"""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import (
    catalogue,
    costing,
    finished_goods,
    production,
    purchase_lots,
    sheets,
    steps,
    stock,
)
from lotbook.operators.skew import Dimension
from lotbook.rules import DEFAULT_RULES, Rules
from lotbook.runtime import run_in_parallel, once, stage, stage_result
from lotbook.sources.tables import Sources


class Ledgers:
    """The tables derived from one set of sources, with no prior state.

    Tables are evaluated lazily: accessing one runs only the stages it depends on. A stage that
    feeds several tables is materialized once in the shared checkpoint directory. Batch costs are
    materialized only with ``keeps_costs``, which is worthwhile when several tables use them;
    otherwise each table that needs them recomputes them.
    """

    last_batch_id = 0
    last_sales_id = 0

    def __init__(
        self, sources: Sources, rules: Rules = DEFAULT_RULES, keeps_costs: bool = False
    ):
        self.spark = sources.spark
        self.sources = sources
        self.rules = rules
        self._keeps_costs = keeps_costs

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Ledgers":
        """Create ledgers from the Parquet tables in ``data_dir``, using the default rules."""
        return cls(Sources.parquet(spark, data_dir))

    def gather(self, *names: str) -> list[Any]:
        """Return the named attributes, running their independent stages in parallel."""
        return run_in_parallel(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    @once
    def items(self) -> Dimension:
        """The current item master."""
        return Dimension(
            catalogue.item_dimension(self.sources["item_master"], self.rules), "item"
        )

    @property
    def stocked_items(self) -> DataFrame:
        """Items tracked in inventory: those classified as purchased or manufactured."""
        return self.items.rows.where("stock_kind IS NOT NULL")

    @once
    def bom_lines(self) -> DataFrame:
        """The bill of materials, with one row per product type and component."""
        return catalogue.unpivot_bom(self.sources["bill_of_materials"], self.rules)

    @once
    def recipes(self) -> Dimension:
        """The components required by each product type."""
        return catalogue.build_bom_dimension(self.bom_lines)

    @once
    def step_totals(self) -> DataFrame:
        """Row count and fingerprint per step."""
        known_totals = self.sources.known_step_totals
        return (
            stage(steps.step_totals(self.sources))
            if known_totals is None
            else known_totals
        )

    @once
    def steps(self) -> DataFrame:
        """Steps with their run ids assigned."""
        return stage(steps.number_steps(self.step_totals, self.rules))

    @once
    def run_ids(self) -> DataFrame:
        """The run id of each step. Reads only the date columns of the sheets."""
        numbered_steps = steps.number_steps(steps.step_totals(self.sources), self.rules)
        return stage(numbered_steps.select("run_id", "step"))

    @once
    def purchases(self) -> DataFrame:
        """Cleaned and typed purchases."""
        return stage(sheets.clean_purchases(self.sources["purchase_log"], self.rules))

    @once
    def production_orders(self) -> DataFrame:
        """Cleaned and typed production orders."""
        return stage(
            sheets.clean_production(self.sources["production_log"], self.rules)
        )

    @once
    def rework_requests(self) -> DataFrame:
        """Deduplicated rework requests, including those that cannot be executed."""
        return stage(
            sheets.rework_requests(self.sources["rework_log"], self.items, self.rules)
        )

    @once
    def rework_orders(self) -> DataFrame:
        """The rework requests that are executed."""
        return sheets.rework_orders(self.rework_requests)

    @once
    def sales_lines(self) -> DataFrame:
        """Sales lines with a positive quantity, enriched with the item's subcategory."""
        lines = sheets.positive_sales_lines(
            self.sources["sales_sheet"], self.rules
        ).selectExpr(
            "row_no",
            "item",
            "entered_at",
            "event_id",
            "sales_date",
            "event_name",
            "qty",
        )
        return stage(self.items.attach(lines, "subcategory"))

    @once
    def count_lines(self) -> DataFrame:
        """One row per physical count and item."""
        return sheets.unpivot_counts(self.sources["count_sheet"], self.rules)

    @once
    def latest_counts(self) -> Dimension:
        """The latest physical count for each item."""
        return Dimension(stock.latest_counts(self.count_lines), "item")

    @once
    def event_ledger(self) -> DataFrame:
        """One row per sales event."""
        return sheets.event_ledger(self.sources["sales_sheet"], self.rules)

    @once
    def runs(self) -> DataFrame:
        """Production and rework runs: groups of identical units with consecutive batch ids."""
        production_orders, rework_orders, last_id = self.gather(
            "production_orders", "rework_orders", "last_batch_id"
        )
        return stage(
            production.assign_batch_ids(production_orders, rework_orders, last_id)
        )

    @once
    def units(self) -> DataFrame:
        """One row per produced or rebuilt unit, with its batch id."""
        return production.explode_units(self.runs)

    @once
    def queue(self) -> DataFrame:
        """Production runs and withdrawal requests, with their positions in each item's queue."""
        self.gather("runs", "sales_lines")
        requests = finished_goods.build_withdrawal_requests(
            self.rework_orders, self.sales_lines, self.rules
        )
        return finished_goods.assign_queue_positions(self._runs_on_offer(), requests)

    @once
    def fates(self) -> DataFrame:
        """The outcome of each batch: the sale or teardown that consumed it, if any."""
        return finished_goods.get_batch_outcomes(self._taken_units)

    @once
    def short_requests(self) -> DataFrame:
        """Sales lines and teardowns in ``queue`` that could not be fully allocated."""
        return finished_goods.short_requests(self._taken_units)

    @once
    def run_draws(self) -> DataFrame:
        """Purchase lot allocations and shortfalls per production run and resale line."""
        self.gather("fates", "recipes", "purchases")
        material_draws = purchase_lots.material_draws(
            self.runs, self.fates, self.recipes, self.rules
        )
        resale_draws = purchase_lots.resale_draws(self.sales_lines, self.rules)
        allocate_lots = partial(
            purchase_lots.draw_lots, self._receipts(), material_draws, resale_draws
        )
        return stage_result(self.spark, allocate_lots)

    @once
    def lot_draws(self) -> DataFrame:
        """Purchase lot allocations and shortfalls per batch and resale line."""
        return purchase_lots.draws_per_unit(self.run_draws)

    @once
    def lot_movements(self) -> DataFrame:
        """Consumption, returns and resale of purchase lots."""
        return purchase_lots.lot_movements(self.lot_draws)

    @once
    def batches(self) -> DataFrame:
        """Batch outcomes (``fates``) with each batch's cost."""
        batches = self._costed_batches()
        return stage(batches) if self._keeps_costs else batches

    @once
    def movements(self) -> DataFrame:
        """All lot and batch movements from production, rework and sales."""
        return self.lot_movements.unionByName(costing.batch_movements(self.batches))

    @once
    def run_movements(self) -> DataFrame:
        """The ``movements`` for aggregation: a run's draws from a lot may be a single row."""
        lot_movements = purchase_lots.lot_movements(self.run_draws)
        return lot_movements.unionByName(costing.batch_movements(self.batches))

    @once
    def costed_sales(self) -> DataFrame:
        """Sales ledger rows without their ids, which most reports do not need."""
        return costing.costed_sales(self.movements)

    @once
    def purchase_ledger(self) -> DataFrame:
        """Every purchase lot with its remaining quantity."""
        return purchase_lots.apply_lot_changes(
            self._lots_before_draws(), self.lot_movements
        )

    @once
    def production_ledger(self) -> DataFrame:
        """Components consumed and returned, and units produced and torn down."""
        return costing.production_ledger(self.movements)

    @once
    def production_lots(self) -> DataFrame:
        """Every finished unit with its cost and status."""
        return costing.production_lots(self.batches)

    @once
    def event_sales_ledger(self) -> DataFrame:
        """Cost of goods sold per sales line and lot."""
        return costing.event_sales_ledger(*self.gather("costed_sales", "last_sales_id"))

    @once
    def rework_ledger(self) -> DataFrame:
        """The torn-down batch and the rebuilt batch for each reworked unit."""
        return finished_goods.rework_ledger(*self.gather("units", "fates"))

    @once
    def stock_shortages(self) -> DataFrame:
        """All demand that was not fully met."""
        lot_shortages = purchase_lots.lot_shortages(self.lot_draws)
        return lot_shortages.unionByName(
            finished_goods.unit_shortages(self.short_requests)
        )

    @once
    def stock_entries(self) -> DataFrame:
        """Signed quantity changes for all lots and batches, including purchases."""
        return stock.stock_entries(*self.gather("purchases", "run_movements"))

    @once
    def count_adjustments(self) -> DataFrame:
        """Counted versus book quantity, per item and day."""
        return stock.count_adjustments(*self.gather("count_lines", "stock_entries"))

    @once
    def opening_stock(self) -> DataFrame:
        """The opening balance rows of the inventory history."""
        return stock.opening_stock(self.stocked_items, self.rules)

    @once
    def inventory_history(self) -> DataFrame:
        """The balance of each stock row after every run that affected it."""
        adjustments, numbered_steps = self.gather("count_adjustments", "steps")
        changes = stock.stock_changes(
            self.stock_entries, stage(adjustments), self.items
        )
        return stock.inventory_history(self.opening_stock, changes, numbered_steps)

    @once
    def balances(self) -> DataFrame:
        """Closing stock balances per item and lot."""
        adjustments = stock.latest_adjustments(
            *self.gather("latest_counts", "stock_entries")
        )
        changes = stock.stock_changes(self.stock_entries, adjustments, self.items)
        return stock.closing_stock(changes, self.stocked_items, self.rules)

    @once
    def current_inventory(self) -> DataFrame:
        """The ``balances`` enriched with item attributes."""
        return stock.current_inventory(self.balances, self.items)

    @once
    def _taken_units(self) -> DataFrame:
        return stage(finished_goods.allocate_units(self.queue))

    def _runs_on_offer(self) -> DataFrame:
        return self.runs

    def _lots_before_draws(self) -> DataFrame:
        return purchase_lots.to_purchase_ledger(self.purchases)

    def _receipts(self) -> DataFrame:
        return purchase_lots.lot_receipts(self._lots_before_draws())

    def _costed_batches(self) -> DataFrame:
        return costing.cost_batches(*self.gather("fates", "lot_movements"))
