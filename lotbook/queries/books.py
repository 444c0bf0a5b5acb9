"""Queries for the lifecycle of the books: initialize, build, post, restate, restore and export.

Several replay the sources around a cutoff date into separate books. This shows the effect of a
posting, and of late-arriving rows, without modifying the live books.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotbook.functions.amounts import total_amount
from lotbook.functions.sql import exprs, literal
from lotbook.operators import sheets, stock
from lotbook.plans import audit, books, merges, posting, year_end
from lotbook.plans.ledgers import Ledgers
from lotbook.queries.output import resolve_output_dir
from lotbook.reports.sales import restated_sales
from lotbook.runtime import run_in_parallel, stage, temporary_stages
from lotbook.sources.csv_export import export_books, in_file_order, read_export
from lotbook.sources.schemas import BOOK_FIELDS
from lotbook.sources.store import TableStore
from lotbook.sources.tables import Sources

MIDYEAR = date(2026, 6, 30)


def initialize_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize empty books twice to demonstrate idempotency, and return their opening stock."""
    sources = Sources.parquet(spark, data_dir)
    path = resolve_output_dir(spark, out_dir)
    books.initialize_books(sources, path)
    return books.initialize_books(sources, path)["current_inventory"]


def build_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and publish the nine tables, and return control totals for the stored data."""
    store = posting.build_books(
        Sources.parquet(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    return books.control_totals(store)


def audit_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the books, then run consistency checks across the stored tables."""
    store = posting.build_books(
        Sources.parquet(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    return audit.audit_books(store)


def post_new_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_through: date = MIDYEAR,
) -> DataFrame:
    """Build the books through ``built_through``, post later activity, and return the new sales.

    The posting runs twice to simulate a scheduler retry. The second run is a no-op.
    """
    sources = Sources.parquet(spark, data_dir)
    path = resolve_output_dir(spark, out_dir)
    posting.build_books(sheets.filter_by_business_date(sources, built_through), path)
    posting.post_books(sources, path)
    ledger = posting.post_books(sources, path)["event_sales_ledger"]
    return ledger.where(f"sales_date > {literal(built_through)}")


def restate_late_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entered_through: date = MIDYEAR,
) -> DataFrame:
    """Return sales lines entered by ``entered_through`` whose cost was restated by later rows."""
    sources = Sources.parquet(spark, data_dir)
    path = resolve_output_dir(spark, out_dir)
    before = posting.build_books(
        sheets.filter_by_entry_date(sources, entered_through), path
    )
    after = posting.post_books(sources, path)
    return restated_sales(
        before["event_sales_ledger"],
        after["event_sales_ledger"],
        before["event_ledger"],
    )


def resume_interrupted_posting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_through: date = date(2025, 12, 31),
) -> DataFrame:
    """Simulate a posting that fails after three tables, rerun it, and return production totals.

    The result has one row per day and movement type in the stored production ledger.
    """
    sources = Sources.parquet(spark, data_dir)
    path = resolve_output_dir(spark, out_dir)
    committed_books = posting.build_books(
        sheets.filter_by_business_date(sources, built_through), path
    )
    table_subset = ("production_ledger", "event_ledger", "rework_ledger")
    with temporary_stages(spark):
        posting.Posting(Ledgers(sources), committed_books).write(table_subset)
    return books.production_totals(
        posting.post_books(Sources.parquet(spark, data_dir), path)
    )


def restore_books_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = date(2026, 3, 14),
    activity: str = "Production",
) -> DataFrame:
    """Build the books, restore them to just after ``activity`` on ``day``, and return the stock."""
    base_dir = resolve_output_dir(spark, out_dir)
    latest_books = posting.build_books(
        Sources.parquet(spark, data_dir), f"{base_dir}/books"
    )
    return books.restore_books(latest_books, f"{base_dir}/restored", day, activity)[
        "current_inventory"
    ]


def stock_after_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entered_through: date = MIDYEAR,
) -> DataFrame:
    """Return opening, midpoint and final stock snapshots of the books as of ``entered_through``."""
    sources_at_cutoff = sheets.filter_by_entry_date(
        Sources.parquet(spark, data_dir), entered_through
    )
    store = posting.build_books(sources_at_cutoff, resolve_output_dir(spark, out_dir))
    last_run_id = store["posted_steps"].count()
    return books.stock_after_runs(store, [0, last_run_id // 2, last_run_id])


def carry_forward_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    closing_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Close the books using rows entered by ``closing_date``, and post later activity to new books.

    Return the opening and closing quantities of each stock row where either is non-zero.
    """
    sources = Sources.parquet(spark, data_dir)
    base_dir = resolve_output_dir(spark, out_dir)
    sources_at_cutoff = sheets.filter_by_entry_date(
        sheets.filter_by_business_date(sources, closing_date), closing_date
    )
    old_books = posting.build_books(sources_at_cutoff, f"{base_dir}/old")
    opening_books = year_end.carry_forward_books(
        old_books, closing_date, f"{base_dir}/new"
    )
    posted_books = posting.post_books(sources, f"{base_dir}/new")
    opening_stock = opening_books["current_inventory"].selectExpr(
        *stock.STOCK_KEY, "qty AS opening_qty"
    )
    total_exprs = (
        f"{total_amount('opening_qty')} AS opening_qty",
        f"{total_amount()} AS closing_qty",
    )
    return (
        opening_stock.unionByName(
            posted_books["current_inventory"], allowMissingColumns=True
        )
        .groupBy(*stock.STOCK_KEY)
        .agg(*exprs(*total_exprs, "max(cost) AS cost"))
        .where("opening_qty != 0 OR closing_qty != 0")
    )


def refresh_dashboard_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entered_through: date = MIDYEAR,
) -> DataFrame:
    """Export the books as of ``entered_through``, refresh them, and summarize both exports."""
    sources = Sources.parquet(spark, data_dir)
    base_dir = resolve_output_dir(spark, out_dir)
    books_path = f"{base_dir}/books"
    export_path = f"{base_dir}/export"

    def compute_export_totals() -> DataFrame:
        exported_tables = {
            table: read_export(spark, export_path, table) for table in BOOK_FIELDS
        }
        return stage(books.control_totals(exported_tables))

    initial_books = posting.build_books(
        sheets.filter_by_entry_date(sources, entered_through), books_path
    )
    export_books(spark, initial_books, export_path)
    initial_counts = compute_export_totals().selectExpr(
        "table_name", "row_count AS first_rows"
    )
    posting.refresh_dashboard(sources, books_path, export_path)
    return initial_counts.join(compute_export_totals(), "table_name")


def export_books_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and export the books, then read back the inventory with each record's file position."""
    base_dir = resolve_output_dir(spark, out_dir)
    store = posting.build_books(Sources.parquet(spark, data_dir), f"{base_dir}/books")
    export_books(spark, store, f"{base_dir}/export")
    records = read_export(
        spark, f"{base_dir}/export", "current_inventory", dates_as_text=True
    )
    return in_file_order(records, "position").selectExpr(
        "position",
        "entered_at AS time_text",
        "stock_date AS date_text",
        "activity",
        *stock.STOCK_KEY,
        "qty",
        "cost",
    )


def upsert_lot_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_through: date = date(2026, 11, 30),
) -> DataFrame:
    """Upsert the latest lots into the ``stored_through`` snapshot, and report each lot's change."""
    sources = Sources.parquet(spark, data_dir)
    store = TableStore.open(spark, resolve_output_dir(spark, out_dir))

    def build_lot_tables(activity: Sources) -> dict[str, DataFrame]:
        return dict(
            zip(merges.LOT_TABLES, Ledgers(activity).gather(*merges.LOT_TABLES))
        )

    sources_at_cutoff = sheets.filter_by_business_date(sources, stored_through)
    before, latest_lots = run_in_parallel(
        spark,
        lambda: merges.upsert_lots(store, build_lot_tables(sources_at_cutoff)),
        lambda: build_lot_tables(sources),
    )
    return merges.lot_status_changes(before, merges.upsert_lots(before, latest_lots))


def merge_stock_deltas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge monthly stock movements into per-lot balances, simulating a retry of one load."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    movements = stage(
        stock.stock_movements(*ledgers.gather("stock_entries", "run_ids"))
    )
    load_filters = {
        "opening": "step_date <= '2026-09-30'",
        "october": "step_date BETWEEN '2026-10-01' AND '2026-10-31'",
        "november": "step_date BETWEEN '2026-11-01' AND '2026-11-30'",
        "rest": "step_date >= '2026-12-01'",
    }
    store = TableStore.open(spark, resolve_output_dir(spark, out_dir))
    for load_id in ("opening", "october", "november", "november", "rest"):
        store = merges.merge_stock_deltas(
            store, load_id, movements.where(load_filters[load_id])
        )
    return store["stock"]


def backfill_event_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entered_through: date = MIDYEAR,
) -> DataFrame:
    """Backfill the ``entered_through`` event ledger, and return events on the rewritten dates."""
    sources = Sources.parquet(spark, data_dir)
    initial_events = Ledgers(
        sheets.filter_by_entry_date(sources, entered_through)
    ).event_ledger
    store = TableStore.open(spark, resolve_output_dir(spark, out_dir))
    before, _ = merges.backfill_events(store, initial_events)
    after, rewritten_dates = merges.backfill_events(
        before, Ledgers(sources).event_ledger
    )
    existing_events = before["event_ledger"].selectExpr("row_no", "false AS is_new")
    return (
        after["event_ledger"]
        .where(merges.is_in_expr("sales_date", rewritten_dates))
        .join(existing_events, "row_no", "left")
        .selectExpr(
            "row_no", "sales_date", "event_id", "event_name", "is_new IS NULL AS is_new"
        )
    )
