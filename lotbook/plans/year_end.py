"""Close a period by carrying its closing state forward into new books."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.activities import SALES, Step
from lotbook.functions.amounts import to_amount
from lotbook.functions.sql import literal
from lotbook.operators import stock
from lotbook.operators.skew import without_broadcast, stage_keys
from lotbook.plans.books import (
    POSTED_TABLES,
    BooksBeforeCutoff,
    require_posted,
    load_rules,
)
from lotbook.plans.layout import overwrite_change
from lotbook.runtime import stage
from lotbook.sources.store import TableStore


def carry_forward_books(
    books: TableStore, closing_date: date, target_path: str
) -> TableStore:
    """Create books at ``target_path`` from the state of ``books`` at the end of ``closing_date``.

    This carries forward the balances (including count adjustments), unsold batches and their
    material consumption, every lot that has stock or may receive returns, and the last assigned
    IDs. A carried lot's quantity is its remaining quantity plus the quantity in carried batches.
    Later postings process only rows dated after ``closing_date`` and do not depend on the old
    books, which are not modified.
    """
    target = TableStore.open(books.version.spark, target_path)
    if target.version.number:
        raise FileExistsError(f"there are already tables under {target_path}")
    rules = load_rules(require_posted(books))
    if closing_date < rules.opening_date:
        raise ValueError(f"the books open only on {rules.opening_date}")
    rules = replace(rules, opening_date=closing_date)
    snapshot = BooksBeforeCutoff(books, Step(closing_date, SALES.priority).following())

    active_batches = stage(snapshot["production_lots"].where("status = 'Active'"))
    active_batch_ids = stage_keys(active_batches.select("batch_id"))
    batch_movements = stage(
        snapshot["production_ledger"].join(active_batch_ids, "batch_id", "left_semi")
    )
    consumed_by_lot = batch_movements.groupBy("purchase_id").agg(
        expr("-sum(qty) AS in_batches")
    )
    lots = (
        snapshot["purchase_ledger"]
        .join(without_broadcast(consumed_by_lot), "purchase_id", "left")
        .where("qty_left != 0 OR in_batches IS NOT NULL")
        .withColumn("qty", expr(to_amount("qty_left + coalesce(in_batches, 0)")))
        .drop("in_batches")
    )
    balances = stock.latest_balances(snapshot["inventory_history"]).where(
        stock.IS_OPEN_ROW
    )
    opening_stock = stage(stock.to_opening_stock(balances, rules))

    tables = {table: books[table].limit(0) for table in POSTED_TABLES} | {
        "item_dimension": books["item_dimension"],
        "purchase_ledger": lots,
        "production_ledger": batch_movements,
        "production_lots": active_batches,
        "inventory_history": opening_stock,
        "current_inventory": stock.current_inventory(opening_stock, snapshot.items),
    }
    carried_ids = {
        "batch_id": snapshot.last_id("production_ledger", "batch_id"),
        "sales_id": snapshot.last_id("event_sales_ledger", "sales_id"),
    }
    return target.publish(
        {table: overwrite_change(table, df) for table, df in tables.items()},
        rules=rules.as_notes(),
        recipes=books.notes["recipes"],
        carried_ids=carried_ids,
    )


def reclassified_carried_items(books: TableStore, items: DataFrame) -> DataFrame:
    """Return items with carried-forward lots or batches whose ``stock_kind`` differs in ``items``.

    Reclassification changes their opening balances, which can only be recomputed from the old
    books. Post the change there, then carry the books forward again.
    """
    opening_date_sql = literal(load_rules(books).opening_date)
    lots = (
        books["purchase_ledger"]
        .where(f"purchase_date <= {opening_date_sql}")
        .select("item")
    )
    batches = (
        books["production_lots"]
        .where(f"made_date <= {opening_date_sql}")
        .select("item")
    )
    posted_items = books["item_dimension"].selectExpr(
        "item", "stock_kind AS posted_kind"
    )
    reclassified = posted_items.join(items, "item", "full").where(
        "NOT posted_kind <=> stock_kind"
    )
    return reclassified.join(lots.union(batches), "item", "left_semi")
