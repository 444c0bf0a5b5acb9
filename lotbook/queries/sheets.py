"""Queries that ingest, parse, reshape and validate the source sheets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import catalogue, sheets, steps, validation
from lotbook.plans.ledgers import Ledgers
from lotbook.queries.output import resolve_output_dir, publish_and_read
from lotbook.reports import data_entry
from lotbook.sources.csv_sheets import ingest_exports, ingested_sources
from lotbook.sources.sheet_files import COUNT_FILES, SALES_FILES, ingest_files
from lotbook.sources.tables import Sources


def ingest_sales_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the stalls' wide sales files, unpivoted to one row per record and item column."""
    files = Sources.parquet(spark, data_dir)["sheet_files"]
    return ingest_files(files, SALES_FILES, resolve_output_dir(spark, out_dir))["lines"]


def ingest_count_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the stalls' wide count files, unpivoted to one row per record and item column."""
    files = Sources.parquet(spark, data_dir)["sheet_files"]
    return ingest_files(files, COUNT_FILES, resolve_output_dir(spark, out_dir))["lines"]


def ingest_sheet_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV exports of all nine sheets as typed tables, and report record outcomes."""
    exports = Sources.parquet(spark, data_dir)["sheet_exports"]
    store = ingest_exports(exports, resolve_output_dir(spark, out_dir))
    return data_entry.record_outcomes(store["loaded_records"], ingested_sources(store))


def validate_source_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid activity rows and return their validation errors."""
    invalid_rows = validation.quarantine(Sources.parquet(spark, data_dir))
    return publish_and_read(out_dir, quarantine=invalid_rows).select(
        "source", "row_id", "problem"
    )


def item_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each item's effective master record, classified as purchased or manufactured."""
    item_master = Sources.parquet(spark, data_dir)["item_master"]
    return publish_and_read(
        out_dir, item_dimension=catalogue.item_dimension(item_master)
    )


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated purchases as lots, with parsed dates, entry timestamps and unit costs."""
    return sheets.clean_purchases(Sources.parquet(spark, data_dir)["purchase_log"])


def clean_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated production rows as orders with integer quantities."""
    return sheets.clean_production(Sources.parquet(spark, data_dir)["production_log"])


def unpivot_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sales sheet to one row per event and item."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    return sheets.unpivot_sales(ledgers.sources["sales_sheet"], ledgers.items)


def unpivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the count sheet to one row per physical count and item."""
    return Ledgers.from_parquet(spark, data_dir).count_lines


def unpivot_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the bill of materials to one row per product type and supply."""
    return Ledgers.from_parquet(spark, data_dir).bom_lines


def rework_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish valid, deduplicated rework requests, and separately those with unknown outputs."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    unknown_outputs = sheets.unknown_rework_outputs(ledgers.rework_requests)
    return publish_and_read(
        out_dir,
        rework_orders=ledgers.rework_orders,
        unknown_rework_outputs=unknown_outputs,
    )


def posting_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (date, activity) pair in the sources, numbered in posting order."""
    totals = steps.step_totals(Sources.parquet(spark, data_dir))
    return steps.posting_steps(steps.number_steps(totals))


def unposted_rows(
    spark: SparkSession, data_dir: str, posted_through: date = date(2026, 6, 30)
) -> DataFrame:
    """Return rows entered after ``posted_through``, flagging those backdated to a posted date."""
    entries = data_entry.entry_log(Sources.parquet(spark, data_dir))
    return data_entry.unposted_rows(entries, posted_through)


def detect_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's entries can be appended, or how far back they restate the books."""
    return data_entry.detect_late_data(
        data_entry.entry_log(Sources.parquet(spark, data_dir))
    )


def entry_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data entry lag quantiles, which indicate when a month can be considered complete."""
    return data_entry.entry_lag_quantiles(
        data_entry.entry_log(Sources.parquet(spark, data_dir))
    )


def repeated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate submissions that would double-count a stock movement."""
    return data_entry.repeated_submissions(Sources.parquet(spark, data_dir))


def unknown_item_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item keys in the sheets that are missing from the item master, with suggested fixes."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    return data_entry.unknown_item_references(ledgers.sources, ledgers.items.rows)
