"""Streaming queries that process all available source files and return the updated sink table.

Rerunning a query with the same ``out_dir`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from lotbook.plans.ledgers import Ledgers
from lotbook.queries.output import resolve_output_dir
from lotbook.sources.store import TableStore
from lotbook.streaming import totals
from lotbook.streaming.runner import read_table_stream


def stream_daily_item_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate units sold by business date and item, including all late-arriving rows."""
    output_path = resolve_output_dir(spark, out_dir)
    sales = read_table_stream(spark, data_dir, "sales_sheet")
    items = Ledgers.from_parquet(spark, data_dir).items
    totals.start_daily_item_sales_stream(sales, items, output_path).awaitTermination()
    return TableStore.open(spark, output_path)["daily_item_sales"]


def stream_latest_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each item's latest physical count, ignoring older counts that arrive late."""
    output_path = resolve_output_dir(spark, out_dir)
    counts = read_table_stream(spark, data_dir, "count_sheet")
    totals.start_latest_counts_stream(counts, output_path).awaitTermination()
    return TableStore.open(spark, output_path)["latest_counts"]


def stream_rework_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate rework requests, counting submissions and flagging conflicting duplicates."""
    output_path = resolve_output_dir(spark, out_dir)
    submissions = read_table_stream(spark, data_dir, "rework_log")
    totals.start_rework_requests_stream(submissions, output_path).awaitTermination()
    return TableStore.open(spark, output_path)["rework_requests"]


def stream_sales_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly units per item from the stalls' sales files, ignoring duplicate files."""
    output_path = resolve_output_dir(spark, out_dir)
    files = read_table_stream(spark, data_dir, "sheet_files")
    totals.start_monthly_file_sales_stream(files, output_path).awaitTermination()
    return TableStore.open(spark, output_path)["monthly_sales"]
