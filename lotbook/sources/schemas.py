"""Schemas of the source tables and the books, including their spreadsheet headers."""

from typing import NamedTuple

CELLS_COLUMN = "other_cells"
CELLS_TYPE = "array<struct<item:string,qty:string>>"

# Wide-format sheets, where every undeclared column represents an item.
WIDE_SHEETS = ("sales_sheet", "count_sheet")

# Sentinel value for an item column that is missing from a row's source file.
NO_CELL = "<no such column>"


class Field(NamedTuple):
    """A column definition: name, SQL type, spreadsheet header and whether it is optional."""

    name: str
    type: str
    header: str | None = None
    optional: bool = False


_ROW_NO = Field("row_no", "bigint")
_ENTRY_TIME = Field("entry_time", "string", "Timestamp")
_OTHER_CELLS = Field(CELLS_COLUMN, CELLS_TYPE, optional=True)

# Headers match the business's source spreadsheets.
SOURCE_FIELDS: dict[str, tuple[Field, ...]] = {
    "item_master": (
        _ROW_NO,
        Field("item", "string", "Key"),
        Field("style", "string", "Style"),
        Field("subcategory", "string", "Subcategory"),
        Field("category", "string", "Category"),
        Field("final_product", "boolean", "Final Product"),
        Field("input_product", "boolean", "Input Product"),
    ),
    "bill_of_materials": (
        _ROW_NO,
        Field("subcategory", "string", "Subcategory"),
        Field("backboard_size", "string", "Backboard Size", optional=True),
        Field("plastic_sleeve_size", "string", "Plastic Sleeve Size", optional=True),
        Field("matting_size", "string", "Matting Size", optional=True),
        Field("frame_size", "string", "Frame Size", optional=True),
    ),
    "stock_levels": (
        _ROW_NO,
        Field("category", "string", "Category"),
        Field("reorder_stock_level", "decimal(18,4)", "Reorder Stock Level"),
    ),
    "stock_exceptions": (
        _ROW_NO,
        Field("style", "string", "Style"),
        Field("category", "string", "Category"),
        Field("stock_level", "decimal(18,4)", "Stock Level"),
    ),
    "purchase_log": (
        Field("purchase_id", "bigint", "Purchase_ID"),
        _ENTRY_TIME,
        Field("purchase_date", "string", "Date of Purchase"),
        Field("invoice", "string", "Invoice / Purchase Orders"),
        Field("item", "string", "Item"),
        Field("quantity_bought", "decimal(18,4)", "Quantity Bought"),
        Field("price_each", "string", "Price (each)"),
        Field("subtotal", "string", "Subtotal"),
        Field("status", "string", "Status"),
    ),
    "production_log": (
        _ROW_NO,
        _ENTRY_TIME,
        Field("production_date", "string", "Date of Production"),
        Field("item_made", "string", "Item Made"),
        Field("style", "string", "Style"),
        Field("subcategory", "string", "Subcategory"),
        Field("qty_made", "string", "Qty Made"),
    ),
    "rework_log": (
        _ROW_NO,
        Field("rework_id", "bigint", "Cannibal_ID"),
        _ENTRY_TIME,
        Field("rework_date", "string", "Date of Cannibalization"),
        Field("input_item", "string", "Input Item"),
        Field("output_item", "string", "Output Item"),
        Field("qty", "bigint", "Qty"),
    ),
    "sales_sheet": (
        _ROW_NO,
        _ENTRY_TIME,
        Field("email_address", "string", "Email Address", optional=True),
        Field("sales_date", "string", "Date of Sales"),
        Field("event_id", "bigint", "Event_ID"),
        Field("event_name", "string", "Name of Event/ Venue"),
        Field("city", "string", "Location (City)"),
        Field("total_sales", "string", "Total Sales($)"),
        Field("tabling_costs", "string", "(Total) Tabling and Additional Costs ($)"),
        Field("event_notes", "string", "Event Notes (weather, etc)"),
        _OTHER_CELLS,
    ),
    "count_sheet": (
        _ROW_NO,
        _ENTRY_TIME,
        Field("count_date", "string", "Date of Inventory"),
        Field("inventory_activity", "string", "Inventory Activity"),
        Field("notes", "string", "Notes", optional=True),
        _OTHER_CELLS,
    ),
    "sheet_files": (
        Field("file_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("sheet", "string"),
        Field("file_name", "string"),
        Field("content", "string"),
    ),
    "sheet_exports": (
        Field("file_id", "bigint"),
        Field("sheet", "string"),
        Field("file_name", "string"),
        Field("content", "string"),
    ),
    "lead_times": (
        _ROW_NO,
        Field("item", "string"),
        Field("supplier", "string"),
        Field("lead_days", "bigint"),
    ),
}

# The nine source tables maintained as spreadsheets.
SHEETS = tuple(
    name for name, fields in SOURCE_FIELDS.items() if any(f.header for f in fields)
)

_ENTERED_AT = Field("entered_at", "timestamp_ntz", "Timestamp")
_ITEM = Field("item", "string", "Item")
_ITEM_ATTRIBUTES = SOURCE_FIELDS["item_master"][2:]
_PURCHASE_ID = Field("purchase_id", "bigint", "Purchase_ID")
_BATCH_ID = Field("batch_id", "bigint", "Batch_ID")
_COST = Field("cost", "decimal(18,4)", "Cost")

# The nine tables that make up the books. Headers match what the dashboards expect in an export.
BOOK_FIELDS: dict[str, tuple[Field, ...]] = {
    "item_dimension": (
        Field("item", "string", "Key"),
        *_ITEM_ATTRIBUTES,
        Field("stock_kind", "string"),
    ),
    "event_ledger": (
        _ROW_NO,
        Field("event_id", "bigint", "Event_ID"),
        _ENTERED_AT,
        Field("sales_date", "date", "Date of Sales"),
        Field("event_name", "string", "Event Name"),
        Field("city", "string", "Location (City)"),
        Field("total_sales", "string", "Total Sales($)"),
        Field("tabling_costs", "string", "(Total) Tabling and Additional Costs ($)"),
        Field("event_notes", "string", "Event Notes (weather, etc)"),
    ),
    "purchase_ledger": (
        _PURCHASE_ID,
        _ENTERED_AT,
        Field("purchase_date", "date", "Date of Purchase"),
        Field("invoice", "string", "Invoice / Purchase Orders"),
        _ITEM,
        Field("qty", "decimal(18,4)", "Quantity Bought"),
        _COST,
        Field("price_each", "string", "Price (each)"),
        Field("subtotal", "string", "Subtotal"),
        Field("status", "string", "Status"),
        Field("qty_left", "decimal(18,4)"),
    ),
    "production_ledger": (
        _BATCH_ID,
        _ENTERED_AT,
        Field("move_date", "date", "Date of Production"),
        Field("activity", "string"),
        _ITEM,
        _PURCHASE_ID,
        Field("move_type", "string", "Type"),
        Field("qty", "decimal(18,4)", "Qty Delta"),
        _COST,
    ),
    "production_lots": (
        _BATCH_ID,
        _ENTERED_AT,
        Field("made_date", "date", "Date of Production"),
        _ITEM,
        _COST,
        Field("qty", "bigint", "Qty"),
        Field("status", "string", "Status"),
    ),
    "event_sales_ledger": (
        Field("sales_id", "bigint", "Sales_ID"),
        _ROW_NO,
        _ENTERED_AT,
        Field("event_id", "bigint", "Event_ID"),
        Field("sales_date", "date", "Date of Sales"),
        Field("event_name", "string", "Event Name"),
        _ITEM,
        Field("subcategory", "string", "Subcategory"),
        Field("qty", "decimal(18,4)", "Qty Sold"),
        _PURCHASE_ID,
        _BATCH_ID,
        Field("cost", "decimal(18,4)", "Cost (ea)"),
    ),
    "rework_ledger": (
        _ROW_NO,
        Field("unit_no", "bigint"),
        Field("rework_id", "bigint", "Cannibal_ID"),
        _ENTERED_AT,
        Field("rework_date", "date", "Date of Cannibalization"),
        Field("input_item", "string", "Input Item"),
        Field("input_batch_id", "bigint", "Input Batch ID"),
        Field("output_item", "string", "Output Item"),
        Field("output_batch_id", "bigint", "Output Batch ID"),
        Field("qty", "bigint", "Qty"),
    ),
    "current_inventory": (
        _ENTERED_AT,
        Field("stock_date", "date", "Date of Inventory"),
        Field("activity", "string", "Inventory Activity"),
        _ITEM,
        *_ITEM_ATTRIBUTES,
        _PURCHASE_ID,
        _BATCH_ID,
        Field("qty", "decimal(18,4)", "Qty in Stock"),
        _COST,
    ),
    "inventory_history": (
        Field("run_id", "bigint", "Run_ID"),
        Field("next_run_id", "bigint"),
        _ENTERED_AT,
        Field("stock_date", "date", "Date of Inventory"),
        Field("activity", "string", "Inventory Activity"),
        _ITEM,
        _PURCHASE_ID,
        _BATCH_ID,
        Field("qty", "decimal(18,4)", "Qty in Stock"),
        _COST,
    ),
}


def column_names(fields: tuple[Field, ...]) -> list[str]:
    """Return the names of ``fields``, in order."""
    return [field.name for field in fields]


def schema_ddl(fields: tuple[Field, ...]) -> str:
    """Return ``fields`` as a DDL schema string for Spark's readers."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)
