"""Check the example dataset and small variations of it against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from lotbook import Ledgers, Rules
from lotbook.reports import replenishment
from tests.example import example_tables
from tests.support import make_sources, sorted_tuples


@pytest.fixture(scope="module")
def ledgers(spark):
    return Ledgers(make_sources(spark, example_tables()))


def test_rework_reuses_components_returned_to_their_lots(ledgers):
    assert sorted_tuples(
        ledgers.production_lots, "batch_id", "item", "double(cost)", "status"
    ) == [
        (1, "FOX-Mat", 4.85, "Cannibalized"),
        (2, "FOX-Mat", 4.85, "Exhausted"),
        (3, "FOX-Mat", 5.35, "Exhausted"),
        (4, "FOX-Card", 0.85, "Exhausted"),
        (5, "FOX-Card", 0.85, "Active"),
        (6, "FOX-Frm", 1004.75, "Exhausted"),
    ]
    assert sorted_tuples(
        ledgers.rework_ledger, "input_batch_id", "output_batch_id"
    ) == [(1, 6)]


def test_sales_are_allocated_across_lots_and_batches(ledgers):
    columns = (
        "sales_id",
        "event_name",
        "item",
        "qty",
        "purchase_id",
        "batch_id",
        "double(cost)",
    )
    assert sorted_tuples(ledgers.event_sales_ledger, *columns) == [
        (1, "Fair", "FOX-Mat", 1, None, 2, 4.85),
        (2, "Fair", "FOX-Mat", 1, None, 3, 5.35),
        (3, "Fair", "FOX-Stk", 5, 5, None, 0.40),
        (4, "Fair", "FOX-Stk", 2, 9, None, 0.45),
        (5, "Market", "FOX-Card", 1, None, 4, 0.85),
        (6, "Market", "FOX-Frm", 1, None, 6, 1004.75),
        (7, "Market", "FOX-Stk", 2, 9, None, 0.45),
    ]


def test_purchases_equal_goods_sold_plus_closing_stock(ledgers):
    remaining = [
        qty
        for _, qty in sorted_tuples(ledgers.purchase_ledger, "purchase_id", "qty_left")
    ]
    assert remaining == [0, 7, 6, 0, 0, 4, 2, 0, 6]
    tables = (
        ledgers.purchase_ledger,
        ledgers.event_sales_ledger,
        ledgers.current_inventory,
    )
    totals = [
        table.selectExpr("double(sum(qty * cost))").first()[0] for table in tables
    ]
    assert totals == [1042.75, 1019.60, 23.15]
    assert ledgers.stock_shortages.isEmpty()


def test_orders_artwork_for_queued_items_and_skips_items_at_reorder_level(ledgers):
    item_stock_df = replenishment.stock_per_item(ledgers.balances, ledgers.items)
    queue_df = replenishment.production_queue(
        replenishment.style_print_totals(item_stock_df),
        ledgers.sources["stock_levels"],
        ledgers.sources["stock_exceptions"],
    )
    assert sorted_tuples(queue_df.where("queued"), "item", "shortfall") == [
        ("FOX-Card", 2),
        ("FOX-SumP", 3),
    ]
    assert sorted_tuples(
        replenishment.purchase_order(queue_df), "item", "qty", "need", "to_order"
    ) == [
        ("BOARD", 7, 0, False),
        ("FOX-CSto", 2, 3, True),
        ("FOX-Card", 1, 2, None),
        ("FOX-Frm", 0, None, None),
        ("FOX-Mat", 0, None, None),
        ("FOX-Prin", 4, 2, True),
        ("FOX-Stk", 6, 0, False),
        ("FOX-SumP", 0, 3, None),
        ("FRAME", 0, 5, True),
        ("MAT", 0, 5, True),
        ("SLEEVE", 6, 0, False),
    ]


def test_lowest_lot_id_is_consumed_first_and_stock_count_leaves_lots_unchanged(spark):
    tables = example_tables()
    lots = tables["purchase_log"]
    lots[4]["purchase_id"], lots[8]["purchase_id"] = 9, 5
    lots[2]["price_each"] = "free"
    tables["count_sheet"] = [{"row_no": 1, "count_date": "1/6/2025", "FOX-Stk": "4"}]
    result = Ledgers(make_sources(spark, tables))
    sticker_filter = "item = 'FOX-Stk'"
    assert set(sorted_tuples(result.costed_sales.where(sticker_filter), "cost")) == {
        (Decimal("0.45"),)
    }
    stock = sorted_tuples(
        result.current_inventory.where(sticker_filter), "purchase_id", "qty", "activity"
    )
    assert stock == [(None, -2, "Hand Count"), (5, 1, "Sales"), (9, 5, "Purchase")]
    assert sorted_tuples(
        result.production_lots.where("batch_id = 1"), "double(cost)"
    ) == [(4.75,)]


def test_later_receipts_do_not_fill_earlier_shortages(spark):
    tables = example_tables()
    tables["purchase_log"][8]["purchase_date"] = "1/6/2025"
    tables["production_log"][0]["qty_made"] = "4"
    shortages_df = Ledgers(make_sources(spark, tables)).stock_shortages
    assert sorted_tuples(
        shortages_df, "kind", "ref_id", "item", "wanted", "missing"
    ) == [
        ("material", 4, "MAT", 1, 1),
        ("resale", 1, "FOX-Stk", 7, 2),
        ("resale", 2, "FOX-Stk", 2, 2),
    ]


def test_rules_override_opening_date_and_bom_slots(spark):
    rules = Rules(
        opening_date=date(2025, 1, 2), bom_slots=("frame_size", "no_such_slot")
    )
    result = Ledgers(make_sources(spark, example_tables()), rules)
    assert sorted_tuples(result.purchases, "purchase_id") == [(6,), (7,), (8,), (9,)]
    assert sorted_tuples(result.bom_lines, "subcategory", "component") == [
        ("Framed", "FRAME")
    ]
