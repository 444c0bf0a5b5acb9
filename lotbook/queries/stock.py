"""Stock queries: movements, current balances, history and replenishment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import sheets, stock
from lotbook.plans.ledgers import Ledgers
from lotbook.plans.posted import PostedLedgers, open_ledgers
from lotbook.plans.posting import build_books
from lotbook.queries.output import resolve_output_dir, publish_and_read
from lotbook.reports import replenishment, stock_health
from lotbook.runtime import stage
from lotbook.sources.csv_sheets import ingest_exports, ingested_sources
from lotbook.sources.store import Change, TableStore
from lotbook.sources.tables import Sources

YEAR_END = date(2026, 12, 31)


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine counts, purchases, production, rework and costed sales into one log."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    return stock.activity_log(
        *ledgers.gather("count_lines", "purchases", "movements", "run_ids")
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net signed stock change per lot and step."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    return stock.stock_movements(*ledgers.gather("stock_entries", "run_ids"))


def count_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each physical count with book stock, reporting the adjustment and shrinkage."""
    return Ledgers.from_parquet(spark, data_dir).count_adjustments


def current_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish inventory per item and lot, along with a table of the stock it excludes."""
    ledgers = Ledgers(Sources.parquet(spark, data_dir), keeps_costs=True)
    inventory = ledgers.current_inventory
    unlisted = stock_health.unlisted_stock(ledgers.stock_entries, ledgers.items)
    return publish_and_read(
        out_dir, current_inventory=inventory, unlisted_stock=unlisted
    )


def inventory_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each stock row's balance history, with the run range each balance was valid for."""
    history = Ledgers.from_parquet(spark, data_dir).inventory_history
    return publish_and_read(out_dir, inventory_history=history)


def inventory_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Write a full snapshot of stock per lot at each quarter end, partitioned by quarter."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    snapshots = stock.quarterly_snapshots(*ledgers.gather("inventory_history", "steps"))
    change = Change(snapshots, partition_by="string(quarter_end)", is_spread=True)
    store = TableStore.open(spark, resolve_output_dir(spark, out_dir))
    return store.publish({"inventory_snapshots": change})["inventory_snapshots"]


def unlisted_stock(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Return the stock excluded from inventory because its item is unknown or unclassified."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return stock_health.unlisted_stock(ledgers.stock_entries, ledgers.items)


def stockout_spells(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Return the date ranges during which each item was out of stock."""
    return stock_health.stockout_spells(
        open_ledgers(spark, data_dir, books_dir).stock_entries
    )


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    as_of: date = YEAR_END,
    books_dir: str | None = None,
) -> DataFrame:
    """Compute days of cover per item, based on usage in the 90 days ending on ``as_of``."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return stock_health.stock_cover(_item_stock(ledgers), ledgers.run_movements, as_of)


def stock_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: date = YEAR_END,
    books_dir: str | None = None,
) -> DataFrame:
    """Aggregate stock quantity and value by age band, with ages measured at ``as_of``."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return stock_health.stock_aging(ledgers.stock_entries, ledgers.items, as_of)


def shrinkage_by_category(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Aggregate physical count shortages and overages by month and category."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return stock_health.shrinkage_by_category(ledgers.count_adjustments, ledgers.items)


def stock_per_item(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Return the quantity and value on hand per item."""
    return _item_stock(open_ledgers(spark, data_dir, books_dir))


def style_print_totals(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Return stock per item, plus a subtotal row for each style's finished prints."""
    return _stock_with_print_totals(open_ledgers(spark, data_dir, books_dir))


def production_queue(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Compare stock with target levels and flag the products that need production."""
    return _production_queue(open_ledgers(spark, data_dir, books_dir))


def purchase_order(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Flag items to order: artwork for the production queue and low-stock supplies and stickers."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    return replenishment.purchase_order(_production_queue(ledgers), ledgers.rules)


def reorder_from_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV exports, post them to the books and return the reorder plan."""
    output_path = resolve_output_dir(spark, out_dir)
    exports = Sources.parquet(spark, data_dir)["sheet_exports"]
    sources = ingested_sources(ingest_exports(exports, f"{output_path}/sheets"))
    ledgers = PostedLedgers(build_books(sources, f"{output_path}/books"), sources)
    queue = stage(_production_queue(ledgers))
    return replenishment.reorder_plan(_item_stock(ledgers), queue, ledgers.rules)


def buildable_units(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Compute how many units of each product can be built from the components on hand."""
    ledgers = open_ledgers(spark, data_dir, books_dir)
    on_hand = _item_stock(ledgers)
    items, recipes = ledgers.gather("items", "recipes")
    return replenishment.buildable_units(items.rows, recipes, on_hand, ledgers.rules)


def count_less_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stock per item as its latest physical count minus sales on or after that date."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    counts, events = ledgers.gather("count_lines", "event_ledger")
    sales_lines = sheets.non_empty_sales_lines(ledgers.sources["sales_sheet"])
    return replenishment.count_less_sales(counts, sales_lines, events)


def _item_stock(ledgers: Ledgers) -> DataFrame:
    return replenishment.stock_per_item(ledgers.balances, ledgers.items)


def _stock_with_print_totals(ledgers: Ledgers) -> DataFrame:
    return replenishment.style_print_totals(
        stage(_item_stock(ledgers).drop("value", "open_lots"))
    )


def _production_queue(ledgers: Ledgers) -> DataFrame:
    return replenishment.production_queue(
        _stock_with_print_totals(ledgers),
        ledgers.sources["stock_levels"],
        ledgers.sources["stock_exceptions"],
        ledgers.rules,
    )
