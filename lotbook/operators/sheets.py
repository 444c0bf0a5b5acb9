"""Transform manually maintained activity sheets into typed, long-format tables."""

from datetime import date

from pyspark.sql import DataFrame

from lotbook.activities import (
    STOCK_COUNT,
    PRODUCTION,
    PURCHASE,
    REWORK,
    SALES,
    Activity,
)
from lotbook.functions.amounts import to_amount
from lotbook.functions.sql import identifier, literal
from lotbook.functions.text import number_or_zero, read_money, read_number, read_time
from lotbook.operators.ordering import top_row_per_key
from lotbook.operators.skew import Dimension
from lotbook.rules import DEFAULT_RULES, Rules
from lotbook.sources.schemas import (
    CELLS_COLUMN,
    CELLS_TYPE,
    NO_CELL,
    SOURCE_FIELDS,
    column_names,
)
from lotbook.sources.tables import Sources

# Submissions are deduplicated by id and date; each row with a null id is a separate request.
REWORK_REQUEST_KEY = ("rework_id", "rework_date", "IF(rework_id IS NULL, row_no, NULL)")


def entry_date_expr(activity: Activity) -> str:
    """Return SQL for a raw row's UTC entry date, falling back to its business date."""
    return f"coalesce(date({read_time('entry_time')}), {activity.raw_date})"


def is_after_opening(date_expr: str, rules: Rules = DEFAULT_RULES) -> str:
    """Return a SQL predicate that checks whether ``date_expr`` is after the opening date."""
    return f"{date_expr} > {literal(rules.opening_date)}"


def filter_by_business_date(sources: Sources, as_of: date) -> Sources:
    """Filter the activity sheets to rows with a business date on or before ``as_of``."""
    return sources.where_activity(
        lambda activity: f"{activity.raw_date} <= {literal(as_of)}"
    )


def filter_by_entry_date(sources: Sources, as_of: date) -> Sources:
    """Filter the activity sheets to rows entered on or before ``as_of``."""
    return sources.where_activity(
        lambda activity: f"{entry_date_expr(activity)} <= {literal(as_of)}"
    )


def filter_postable_rows(
    sheet: DataFrame, activity: Activity, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return rows after the opening date, with a parsed date column and ``entered_at`` in UTC."""
    date_column = activity.date_column
    return sheet.selectExpr(
        f"* EXCEPT ({date_column}, entry_time)",
        f"{activity.raw_date} AS {date_column}",
        f"{read_time('entry_time')} AS entered_at",
    ).where(is_after_opening(date_column, rules))


def pack_cells(sheet: DataFrame, activity: Activity) -> DataFrame:
    """Pack a wide sheet's dynamic item columns into a single ``cells`` array."""
    schema_columns = column_names(SOURCE_FIELDS[activity.table])
    item_structs = ", ".join(
        f"named_struct('item', {literal(name)}, 'qty', string({identifier(name)}))"
        for name in sheet.columns
        if name not in schema_columns
    )
    cells = f"CAST(array({item_structs}) AS {CELLS_TYPE})"
    if activity is STOCK_COUNT:
        cells = f"filter({cells}, cell -> NOT cell.qty <=> {literal(NO_CELL)})"
    cells += f" || coalesce({CELLS_COLUMN}, array())"
    return sheet.selectExpr(
        *(name for name in schema_columns if name != CELLS_COLUMN), f"{cells} AS cells"
    )


def _explode_item_cells(rows: DataFrame, cell_predicate: str) -> DataFrame:
    """Explode ``cells`` into one row per sheet row and item, summing each item's quantities.

    Duplicate items only occur within a sheet row, so they are aggregated inside the array by
    sorting it and summing consecutive cells of the same item. This avoids shuffling every line.
    """
    sorted_cells = f"""sort_array(transform(
        filter(cells, cell -> {cell_predicate}),
        cell -> struct(cell.item AS item, {number_or_zero("cell.qty")} AS qty)
    ))"""
    group_ends = """filter(
        transform(cells, (cell, index) -> index + 1),
        next -> NOT cells[next - 1].item <=> get(cells, next).item
    )"""
    group_start = "coalesce(get(stretch_ends, index - 1), 0)"
    item_totals = f"""transform(stretch_ends, (stop, index) -> struct(
        cells[stop - 1].item AS item,
        aggregate(
            slice(cells, {group_start} + 1, stop - {group_start} - 1),
            cells[stop - 1].qty,
            (total, cell) -> {to_amount("total + cell.qty")}
        ) AS qty
    ))"""
    return (
        rows.selectExpr("* EXCEPT (cells)", f"{sorted_cells} AS cells")
        .selectExpr("*", f"{group_ends} AS stretch_ends")
        .selectExpr("* EXCEPT (cells, stretch_ends)", f"inline({item_totals})")
    )


def _sales_lines(
    sales_sheet: DataFrame, cell_predicate: str, rules: Rules
) -> DataFrame:
    events = filter_postable_rows(pack_cells(sales_sheet, SALES), SALES, rules).drop(
        "email_address"
    )
    return _explode_item_cells(events, cell_predicate)


def unpivot_sales(
    sales_sheet: DataFrame, items: Dimension, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot to one row per event and item with its subcategory, keeping zeros and negatives."""
    lines = items.attach(
        _sales_lines(sales_sheet, "cell.item IS NOT NULL", rules), "subcategory"
    )
    return lines.selectExpr(
        "row_no",
        "item",
        "entered_at",
        "event_id",
        "sales_date",
        "event_name",
        "subcategory",
        "qty",
    )


def non_empty_sales_lines(
    sales_sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sales lines for non-null cells, with the event columns, ``item`` and ``qty``."""
    return _sales_lines(
        sales_sheet, "cell.item IS NOT NULL AND cell.qty IS NOT NULL", rules
    )


def positive_sales_lines(
    sales_sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``non_empty_sales_lines`` with a positive quantity."""
    return non_empty_sales_lines(sales_sheet, rules).where("qty > 0")


def unpivot_counts(count_sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unpivot to one row per stock count and item, treating empty cells as 0."""
    counts = filter_postable_rows(
        pack_cells(count_sheet, STOCK_COUNT), STOCK_COUNT, rules
    )
    return _explode_item_cells(counts, "cell.item IS NOT NULL").selectExpr(
        "row_no", "item", "entered_at", "count_date", "inventory_activity", "qty"
    )


def event_ledger(sales_sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per sales event, excluding item cells and the submitter's email address."""
    return filter_postable_rows(
        pack_cells(sales_sheet, SALES), SALES, rules
    ).selectExpr(
        "row_no",
        "event_id",
        "entered_at",
        "sales_date",
        "event_name",
        "city",
        "total_sales",
        "tabling_costs",
        "event_notes",
    )


def clean_purchases(purchase_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one lot per purchase, with its unit ``cost`` parsed from the price string."""
    return filter_postable_rows(purchase_log, PURCHASE, rules).selectExpr(
        "purchase_id",
        "entered_at",
        "purchase_date",
        "invoice",
        "item",
        "quantity_bought AS qty",
        f"{read_money('price_each')} AS cost",
        "price_each",
        "subtotal",
        "status",
    )


def clean_production(
    production_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one order per production row with a non-null item, rounded down to whole units."""
    return filter_postable_rows(
        production_log.where("item_made IS NOT NULL"), PRODUCTION, rules
    ).selectExpr(
        "row_no",
        "entered_at",
        "production_date AS made_date",
        "item_made AS item",
        "style",
        "subcategory",
        f"greatest(bigint(floor({read_number('qty_made')})), 0) AS qty",
    )


def rework_requests(
    rework_log: DataFrame, items: Dimension, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate rework requests to their first submission and join output item attributes."""
    submissions = filter_postable_rows(rework_log, REWORK, rules).selectExpr(
        "row_no",
        "rework_id",
        "entered_at",
        "rework_date",
        "input_item",
        "output_item",
        "qty",
    )
    first_submissions = top_row_per_key(submissions, REWORK_REQUEST_KEY, "~row_no")
    attributes = ("style", "subcategory", "true AS is_known")
    return items.attach(first_submissions, *attributes, on="output_item", few=True)


def rework_orders(requests: DataFrame) -> DataFrame:
    """Convert valid ``rework_requests`` into orders to build their output items."""
    return requests.where(
        "is_known AND qty >= 1 AND input_item IS NOT NULL"
    ).selectExpr(
        "row_no",
        "rework_id",
        "entered_at",
        "rework_date",
        "input_item",
        "output_item",
        "style",
        "subcategory",
        "qty",
    )


def unknown_rework_outputs(requests: DataFrame) -> DataFrame:
    """Return the ``rework_requests`` whose output item is missing from the item master."""
    return requests.where("is_known IS NULL").drop("style", "subcategory", "is_known")
