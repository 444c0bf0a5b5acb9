"""Streaming aggregations that merge into stored tables, independent of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotbook.activities import STOCK_COUNT, REWORK, SALES
from lotbook.functions.amounts import total_amount
from lotbook.functions.sql import exprs
from lotbook.operators import sheets
from lotbook.operators.skew import Dimension
from lotbook.plans.merges import merge_by_date, merge_by_key
from lotbook.rules import DEFAULT_RULES, Rules
from lotbook.sources.sheet_files import SALES_FILES, load_new_files
from lotbook.sources.store import Change, TableStore, month_partition_expr
from lotbook.streaming.runner import batch_rows, maintain_tables


def start_daily_item_sales_stream(
    sales: DataFrame,
    items: Dimension,
    path: str,
    rules: Rules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_item_sales``: units sold and event count per business date and item."""

    def aggregate(df: DataFrame) -> DataFrame:
        agg_exprs = exprs(f"{total_amount()} AS qty", "sum(events) AS events")
        daily_sales = items.attach(
            df.groupBy("sales_date", "item").agg(*agg_exprs), "category"
        )
        return daily_sales.select("sales_date", "item", "category", "qty", "events")

    def build_changes(store: TableStore, batch_df: DataFrame) -> dict[str, Change]:
        lines = sheets.positive_sales_lines(
            batch_rows(batch_df, SALES.table), rules
        ).selectExpr(
            "sales_date", "item", "string(NULL) AS category", "qty", "1L AS events"
        )
        return {
            "daily_item_sales": merge_by_date(
                store, "daily_item_sales", lines, aggregate, "sales_date"
            )
        }

    return maintain_tables(sales, path, build_changes, trigger_interval)


def start_latest_counts_stream(
    counts: DataFrame,
    path: str,
    rules: Rules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``latest_counts``: the latest physical count and number of counts per item."""

    def aggregate(df: DataFrame) -> DataFrame:
        latest_expr = "max(struct(count_date, row_no, qty)) AS latest"
        per_item = df.groupBy("item").agg(
            *exprs(latest_expr, "sum(times_counted) AS times_counted")
        )
        return per_item.select("item", "latest.*", "times_counted")

    def build_changes(store: TableStore, batch_df: DataFrame) -> dict[str, Change]:
        lines = sheets.unpivot_counts(
            batch_rows(batch_df, STOCK_COUNT.table), rules
        ).selectExpr("item", "count_date", "row_no", "qty", "1L AS times_counted")
        table = "latest_counts"
        partition_expr = month_partition_expr("count_date")
        return {
            table: merge_by_key(
                store, table, lines, aggregate, ["item"], partition_expr
            )
        }

    return maintain_tables(counts, path, build_changes, trigger_interval)


def start_rework_requests_stream(
    submissions: DataFrame,
    path: str,
    rules: Rules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``rework_requests``: each request's first submission, flagged if duplicates conflict."""
    request_columns = (
        "row_no",
        "rework_id",
        "rework_date",
        "input_item",
        "output_item",
        "qty",
    )
    payload_expr = "struct(input_item, output_item, qty)"

    def deduplicate(df: DataFrame) -> DataFrame:
        agg_exprs = exprs(
            f"min_by(struct({', '.join(request_columns)}), row_no) AS first",
            "sum(submissions) AS submissions",
            f"bool_or(conflicting) OR min({payload_expr}) != max({payload_expr}) AS conflicting",
        )
        requests = df.groupBy(*exprs(*sheets.REWORK_REQUEST_KEY)).agg(*agg_exprs)
        return requests.select("first.*", "submissions", "conflicting")

    def build_changes(store: TableStore, batch_df: DataFrame) -> dict[str, Change]:
        rows = sheets.filter_postable_rows(
            batch_rows(batch_df, REWORK.table), REWORK, rules
        ).selectExpr(*request_columns, "1L AS submissions", "false AS conflicting")
        return {
            "rework_requests": merge_by_date(
                store, "rework_requests", rows, deduplicate, "rework_date"
            )
        }

    return maintain_tables(submissions, path, build_changes, trigger_interval)


def start_monthly_file_sales_stream(
    files: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_sales`` from incoming sales files, deduplicated by file content."""

    def aggregate(df: DataFrame) -> DataFrame:
        agg_exprs = exprs(f"{total_amount()} AS qty", "sum(files) AS files")
        return df.groupBy("month", "item").agg(*agg_exprs)

    def build_changes(store: TableStore, batch_df: DataFrame) -> dict[str, Change]:
        changes = load_new_files(
            store, batch_rows(batch_df, "sheet_files"), SALES_FILES
        )
        if changes:
            per_file = (
                changes.pop("lines")
                .rows.where("qty > 0")
                .groupBy(
                    *exprs("trunc(sales_date, 'month') AS month", "item", "file_id")
                )
                .agg(*exprs(f"{total_amount()} AS qty", "1L AS files"))
                .drop("file_id")
            )
            changes["monthly_sales"] = merge_by_date(
                store, "monthly_sales", per_file, aggregate, "month"
            )
        return changes

    return maintain_tables(files, path, build_changes, trigger_interval)
