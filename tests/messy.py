"""Generate random small-business datasets with data quality issues for differential testing.

All rows are synthetic test data, including the addresses and the deliberately corrupted text.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

_KINDS = {
    "Prin": ("Print", "Print", False, True),
    "CSto": ("CStock", "Card", False, True),
    "Mat": ("Matted", "Print", True, False),
    "Frm": ("Framed", "Print", True, False),
    "Card": ("Card, Greeting", "Card", True, False),
    "Stk": ("Sticker", "Sticker", True, False),
}
_STYLES = ("FOX", "Öwl", "elk")
_SUPPLIES = {
    "board": "Backboard",
    "sleeve": "Sleeve",
    ' 8.5x11, "matte"\r\n': "Matting",
}
_ATTRIBUTES = (
    "item",
    "style",
    "subcategory",
    "category",
    "final_product",
    "input_product",
)
_MADE_ITEMS = [
    f"{style}-{kind}" for style in _STYLES for kind in ("Mat", "Frm", "Card")
]
_PURCHASED_ITEMS = [
    f"{style}-{kind}" for style in _STYLES for kind in ("Prin", "CSto", "Stk")
]
_EDGE_CASE_ITEMS = [None, "fox-mat ", "ghost", "vague", "FOX-Stk", "FOX-Mat"]

# Edge cases: a sticker used as a component, a duplicate recipe, and artwork also listed in a component column.
_RECIPES = [
    {
        "subcategory": "Matted",
        "backboard_size": "board",
        "plastic_sleeve_size": " sleeve\t",
    },
    {"subcategory": "Framed", "backboard_size": "board", "frame_size": "FOX-Stk"},
    {"subcategory": "Framed", "matting_size": ""},
    {"subcategory": "Framed", "backboard_size": "board", "matting_size": "FOX-Prin"},
    {"subcategory": "Card, Greeting", "plastic_sleeve_size": "sleeve"},
    {"subcategory": None, "backboard_size": "board"},
]


class _Generator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.days = [
            date(2025, 1, 1) + timedelta(self.random.randrange(730)) for _ in range(22)
        ]
        self.days += [
            date(2026, 3, 14),
            date(2026, 6, 30),
            date(2026, 11, 30),
            date(2026, 12, 9),
        ]

    def mostly(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.12 else default

    def numbered(self, rows, id_column="row_no"):
        rows = rows + self.random.sample(rows, len(rows) // 15)
        return [
            {**row, id_column: (index - 3) * 3_000_000_007}
            for index, row in enumerate(rows)
        ]

    def sheet(self, n_rows, date_column, make_row, id_column="row_no"):
        rows = []
        for _ in range(n_rows):
            day = self.pick(self.days)
            entry_date = day + timedelta(self.mostly(0, -1, 40, 200))
            hour = self.random.randrange(1, 13)
            timestamps = (
                f"{entry_date:%m/%d/%Y} {hour}:05:00 PM",
                f"{entry_date}T{hour:02}:30:00+05:30",
            )
            dirty_dates = (
                None,
                "2/30/2025",
                "12/31/2024",
                f" {day:%m/%d/%Y}\n",
                f"{day:%m/%d/%Y}",
            )
            time_fields = {
                date_column: self.mostly(
                    f"{day.month}/{day.day}/{day.year}", *dirty_dates
                ),
                "entry_time": self.mostly(self.pick(timestamps), None, "noonish"),
            }
            rows.append((entry_date, time_fields | make_row()))
        return self.numbered(
            [row for _, row in sorted(rows, key=lambda pair: pair[0])], id_column
        )

    def master(self):
        rows = [
            (f"{s}-{kind}", s, *attrs)
            for s in _STYLES
            for kind, attrs in _KINDS.items()
        ]
        rows += [
            (item, None, kind, "Supplies", False, True)
            for item, kind in _SUPPLIES.items()
        ]
        rows += [
            ("vague", "FOX", None, None, True, None),
            (None, "FOX", "Print", "Print", False, True),
            ("elk-Frm", None, "Odd", "Print", True, None),
            ("elk-Card", "elk", "Card, Greeting", "Card", True, True),
            ("elk-Prin", "elk", "Print", "Print", True, False),
            ("FOX-SumP", "FOX", "SumPrint", "Print", True, False),
        ]
        return self.numbered([dict(zip(_ATTRIBUTES, row)) for row in rows])

    def purchase(self):
        price = self.pick(
            ["$0.125", "0.135", "$1,002.50", "2", ".4449", "1.75", "2.25"]
        )
        qty = Decimal(self.random.randrange(1, 7))
        return {
            "invoice": self.mostly(
                f"INV-{self.random.randrange(20)}", None, " ", " INV-1"
            ),
            "item": self.mostly(
                self.pick([*_PURCHASED_ITEMS, *_SUPPLIES, *["board"] * 4]),
                *_EDGE_CASE_ITEMS,
            ),
            "quantity_bought": self.mostly(qty, None, qty * 0, -qty, qty / 4, qty * 9),
            "price_each": self.mostly(price, "free", None, "0", "-$0.005"),
            "subtotal": self.mostly(f"${qty * 2}", None, "n/a"),
            "status": self.mostly("Active", "Exhausted", "active", None),
        }

    def production(self):
        item = self.pick(_MADE_ITEMS)
        style, kind = item.split("-")
        return {
            "item_made": self.mostly(item, *_EDGE_CASE_ITEMS),
            "style": self.mostly(style, None, " ", f" {style} "),
            "subcategory": self.mostly(_KINDS[kind][0], None, " CARD ", "Matted "),
            "qty_made": self.mostly(
                str(self.random.randrange(1, 5)), "0", "-2", "2.7", "x", None
            ),
        }

    def rework(self):
        return {
            "rework_id": self.mostly(self.random.randrange(12), None),
            "input_item": self.mostly(self.pick(_MADE_ITEMS[:5]), *_EDGE_CASE_ITEMS),
            "output_item": self.mostly(self.pick(_MADE_ITEMS[:6]), *_EDGE_CASE_ITEMS),
            "qty": self.mostly(self.random.randrange(1, 4), None, 0, -1),
        }

    def cell(self):
        valid_qty = str(self.random.randrange(1, 4))
        return self.mostly(
            valid_qty, None, "", "x", "NaN", " 2.0 ", "-1", "0.5", "1.5", "40"
        )

    def cells(self, items):
        entries = [
            {
                "item": self.mostly(self.pick(items), *_EDGE_CASE_ITEMS),
                "qty": self.cell(),
            }
            for _ in range(self.random.randrange(5))
        ]
        return self.mostly(entries, None, [None, *entries])

    def event(self):
        return {
            "email_address": "stall@shop.example",
            "event_id": self.mostly(self.random.randrange(30), None),
            "event_name": self.mostly(
                self.pick(["Fair", "ÉXPO", "éxpo ", "市", "Web"]), None, ""
            ),
            "city": self.mostly(self.pick(["Åby", " åby", "Rue"]), None, " "),
            "total_sales": self.mostly(
                f"${self.random.randrange(90)}.50", None, "lots"
            ),
            "tabling_costs": self.mostly("$5", None, "?"),
            "event_notes": self.pick(
                [None, "", ' said "hi",\nleft\\ ', "a\rb", "c\r\nd", "#1"]
            ),
            "FOX-Stk": self.pick([None, self.cell()]),
            "other_cells": self.cells([*_MADE_ITEMS, "Öwl-Stk", "elk-Stk"]),
        }

    def count(self):
        return {
            "inventory_activity": self.mostly("Shelf check", None),
            "board": self.cell(),
            "other_cells": self.cells(_MADE_ITEMS + _PURCHASED_ITEMS),
        }

    def levels(self, qty_column, **key_choices):
        def make_row():
            category = self.mostly(
                self.pick(["Print", "Card", "Sticker", "Supplies"]), None
            )
            qty = self.mostly(Decimal(self.random.randrange(60)), None)
            return {"category": category, qty_column: qty} | {
                k: self.pick(v) for k, v in key_choices.items()
            }

        return self.numbered([make_row() for _ in range(8)])


def messy_tables(seed):
    """Return the source tables for one random business as lists of dicts, keyed by table name."""
    generator = _Generator(seed)
    return {
        "item_master": generator.master(),
        "bill_of_materials": generator.numbered(_RECIPES),
        "stock_levels": generator.levels("reorder_stock_level"),
        "stock_exceptions": generator.levels("stock_level", style=[*_STYLES, None]),
        "purchase_log": generator.sheet(
            230, "purchase_date", generator.purchase, "purchase_id"
        ),
        "production_log": generator.sheet(110, "production_date", generator.production),
        "rework_log": generator.sheet(60, "rework_date", generator.rework),
        "sales_sheet": generator.sheet(70, "sales_date", generator.event),
        "count_sheet": generator.sheet(20, "count_date", generator.count),
    }
