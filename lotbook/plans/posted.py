"""Read ledgers from the stored books, so that reports do not have to rerun lot allocation."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.activities import STOCK_COUNT, PRODUCTION, REWORK, SALES
from lotbook.functions.sql import literal
from lotbook.operators import stock
from lotbook.operators.skew import Dimension
from lotbook.plans.books import open_books, require_posted, load_rules
from lotbook.plans.ledgers import Ledgers
from lotbook.runtime import once
from lotbook.sources.store import TableStore
from lotbook.sources.tables import Sources


def _stored_table_property(table: str) -> property:
    return property(
        lambda self: self.books[table], doc=f"The stored table ``{table}``."
    )


class PostedLedgers(Ledgers):
    """``Ledgers`` that reads its tables from the posted ``books`` where available.

    Activity and rules reflect what was posted, regardless of later changes to the sheets.
    ``sources`` supplies only planning inputs, such as target stock levels. As in the production
    ledger, movements of a component with an unparseable price have a cost of 0.
    """

    steps = run_ids = _stored_table_property("posted_steps")
    event_ledger = _stored_table_property("event_ledger")
    count_lines = _stored_table_property("count_lines")
    purchase_ledger = _stored_table_property("purchase_ledger")
    production_ledger = _stored_table_property("production_ledger")
    production_lots = _stored_table_property("production_lots")
    rework_ledger = _stored_table_property("rework_ledger")
    stock_shortages = _stored_table_property("stock_shortages")
    inventory_history = _stored_table_property("inventory_history")
    event_sales_ledger = costed_sales = _stored_table_property("event_sales_ledger")
    current_inventory = balances = _stored_table_property("current_inventory")

    def __init__(self, books: TableStore, sources: Sources):
        super().__init__(sources, load_rules(books))
        self.books = require_posted(books)

    @once
    def items(self) -> Dimension:
        """The item master that the books were posted with."""
        return Dimension(self.books["item_dimension"], "item")

    @once
    def purchases(self) -> DataFrame:
        """Posted lots as originally received. A lot that was drawn from must have been active."""
        status_expr = "IF(qty_left != qty, 'Active', status) AS status"
        return self.purchase_ledger.selectExpr(
            "* EXCEPT (status, qty_left)", status_expr
        )

    @once
    def movements(self) -> DataFrame:
        """The rows of the production and sales ledgers as signed movements."""
        is_rework = f"activity = {literal(REWORK.name)}"
        step_expr = f"IF({is_rework}, {REWORK.step('move_date')}, {PRODUCTION.step('move_date')})"
        production_movements = self.production_ledger.selectExpr(
            "* EXCEPT (move_date, activity)", f"{step_expr} AS step"
        )
        sales_movements = self.event_sales_ledger.selectExpr(
            "* EXCEPT (sales_id, sales_date, qty)",
            "'Sale' AS move_type",
            f"{SALES.step()} AS step",
            "-qty AS qty",
        )
        return sales_movements.unionByName(
            production_movements, allowMissingColumns=True
        )

    @property
    def run_movements(self) -> DataFrame:
        """Same as ``movements``, because stored rows do not record their production run."""
        return self.movements

    @once
    def lot_movements(self) -> DataFrame:
        """Consumption, returns and resale of purchase lots."""
        return self.movements.where("purchase_id IS NOT NULL")

    @once
    def fates(self) -> DataFrame:
        """The outcome of each batch: the step that consumed it and, if sold, the sales row."""
        batch_movements = self.movements.where("purchase_id IS NULL")
        produced = batch_movements.where("qty > 0").selectExpr(
            "batch_id", "item", "step AS made_step"
        )
        consumed = batch_movements.where("qty < 0").selectExpr(
            "batch_id", "step AS taken_step", "row_no"
        )
        return produced.join(consumed, "batch_id", "left")

    @once
    def count_adjustments(self) -> DataFrame:
        """Counted versus book quantity. The book quantity includes adjustments carried forward."""
        opening_entries = self.inventory_history.where(
            "run_id = 0 AND qty != 0 AND coalesce(purchase_id, batch_id) IS NULL"
        ).selectExpr("item", f"{STOCK_COUNT.step('stock_date')} AS step", "qty")
        entries = self.stock_entries.select(opening_entries.columns).union(
            opening_entries
        )
        return stock.count_adjustments(self.count_lines, entries)


def open_ledgers(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> Ledgers:
    """Open the posted ledgers in ``books_dir`` if given, or derive them from ``data_dir``."""
    if books_dir is None:
        return Ledgers.from_parquet(spark, data_dir)
    return PostedLedgers(open_books(spark, books_dir), Sources.parquet(spark, data_dir))
