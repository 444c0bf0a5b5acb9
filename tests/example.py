"""One week of example data for a fictional art stall, small enough to verify by hand."""

from decimal import Decimal


def _rows(columns, *rows):
    return [
        {"row_no": n, **dict(zip(columns.split(), row))}
        for n, row in enumerate(rows, 1)
    ]


def example_tables():
    """Return the source tables as lists of dicts, rebuilt on each call so tests can mutate them."""
    lots = [
        (2, "FOX-Prin", 2, "$3.00"),
        (2, "BOARD", 10, "$0.50"),
        (2, "SLEEVE", 10, "$0.10"),
        (2, "MAT", 3, "$1.25"),
        (2, "FOX-Stk", 5, "$0.40"),
        (3, "FOX-Prin", 5, "$3.50"),
        (3, "FOX-CSto", 4, "$0.75"),
        (3, "FRAME", 1, "$1,000.00"),
        (3, "FOX-Stk", 10, "$0.45"),
    ]
    reorder_levels = {"Print": 2, "Card": 3, "Sticker": 6, "Supplies": 5}
    return {
        "item_master": _rows(
            "item style subcategory category final_product input_product",
            ("FOX-Prin", "FOX", "Print", "Print", False, True),
            ("FOX-CSto", "FOX", "CStock", "Card", False, True),
            ("FOX-Mat", "FOX", "Matted", "Print", True, False),
            ("FOX-Frm", "FOX", "Framed", "Print", True, False),
            ("FOX-Card", "FOX", "Card, Greeting", "Card", True, False),
            ("FOX-Stk", "FOX", "Sticker", "Sticker", True, False),
            ("BOARD", None, "Backboard", "Supplies", False, True),
            ("SLEEVE", None, "Sleeve", "Supplies", False, True),
            ("MAT", None, "Matting", "Supplies", False, True),
            ("FRAME", None, "Frame", "Supplies", False, True),
        ),
        "bill_of_materials": _rows(
            "subcategory backboard_size plastic_sleeve_size matting_size frame_size",
            ("Matted", "BOARD", "SLEEVE", "MAT", None),
            ("Framed", "BOARD", None, "MAT", "FRAME"),
            ("Card, Greeting", None, "SLEEVE", None, None),
        ),
        "stock_levels": _rows(
            "category reorder_stock_level",
            *((name, Decimal(n)) for name, n in reorder_levels.items()),
        ),
        "stock_exceptions": _rows(
            "style category stock_level", ("FOX", "Print", Decimal(3))
        ),
        "purchase_log": [
            {
                "purchase_id": lot_id,
                "purchase_date": f"1/{day}/2025",
                "entry_time": f"1/{day}/2025 12:00",
                "item": item,
                "quantity_bought": Decimal(qty),
                "price_each": price,
                "status": "Active",
            }
            for lot_id, (day, item, qty, price) in enumerate(lots, 1)
        ],
        "production_log": _rows(
            "production_date item_made style subcategory qty_made",
            ("1/3/2025", "FOX-Mat", "FOX", "Matted", "3"),
            ("1/3/2025", "FOX-Card", "FOX", "Card, Greeting", "2"),
        ),
        "rework_log": _rows(
            "rework_id rework_date input_item output_item qty",
            (1, "1/4/2025", "FOX-Mat", "FOX-Frm", 1),
        ),
        "sales_sheet": _rows(
            "event_id sales_date event_name FOX-Mat FOX-Frm FOX-Card FOX-Stk",
            (1, "1/5/2025", "Fair", "2", "0", None, "7"),
            (2, "1/5/2025", "Market", "x", "1", "1", "2"),
        ),
        "count_sheet": [],
    }
