"""Tests that the ledgers match the row-by-row reference implementation."""

from decimal import Decimal

from lotbook import Ledgers
from lotbook.operators import (
    finished_goods,
    production,
    purchase_lots,
    sheets,
    steps,
    stock,
)
from tests.bookkeeper import ReferenceBookkeeper
from tests.example import example_tables
from tests.messy import messy_tables
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    read_tables,
    settings,
    make_sources,
)

LEDGER_TABLES = (
    "event_ledger",
    "purchase_ledger",
    "production_ledger",
    "production_lots",
    "event_sales_ledger",
    "rework_ledger",
    "stock_shortages",
    "count_adjustments",
    "inventory_history",
    "current_inventory",
)


def assert_ledgers_match(ledgers, tables):
    actual = dict(zip(LEDGER_TABLES, ledgers.gather(*LEDGER_TABLES))) | {
        "posting_steps": steps.posting_steps(ledgers.steps),
        "unpivot_sales": sheets.unpivot_sales(
            ledgers.sources["sales_sheet"], ledgers.items
        ),
        "unpivot_counts": ledgers.count_lines,
        "production_units": production.production_units(ledgers.units),
        "component_demand": production.component_demand(ledgers.units, ledgers.recipes),
        "finished_withdrawals": finished_goods.finished_withdrawals(
            ledgers.queue, ledgers.fates
        ),
        "purchase_lot_movements": purchase_lots.purchase_lot_movements(
            ledgers.lot_movements
        ),
        "stock_movements": stock.stock_movements(ledgers.stock_entries, ledgers.steps),
        "activity_log": stock.activity_log(
            ledgers.count_lines, ledgers.purchases, ledgers.movements, ledgers.steps
        ),
    }
    expected = ReferenceBookkeeper(tables).books
    for name, df in actual.items():
        assert_same_rows(df, expected[name], name)


def test_ledgers_match_reference_on_sample_data(spark, sample_dir):
    assert_ledgers_match(
        Ledgers.from_parquet(spark, sample_dir), read_tables(sample_dir)
    )


def test_ledgers_match_reference_on_messy_data_in_reverse_order(spark):
    tables = messy_tables(2)
    reversed_tables = {table: rows[::-1] for table, rows in tables.items()}
    assert_ledgers_match(Ledgers(make_sources(spark, reversed_tables)), tables)


def test_ledgers_match_reference_on_messy_data_with_split_groups(spark):
    tables = messy_tables(3)
    with settings(spark, LARGE_SCALE_CONF):
        assert_ledgers_match(Ledgers(make_sources(spark, tables)), tables)


def test_ledgers_handle_multi_run_orders_and_special_item_column_names(spark):
    tables = example_tables()
    for lot in tables["purchase_log"]:
        lot["quantity_bought"] *= Decimal("70.25")
    tables["production_log"][0]["qty_made"] = str(2 * production.MAX_UNITS_PER_RUN + 9)
    tables["rework_log"][0]["qty"] = production.MAX_UNITS_PER_RUN + 3
    for event in tables["sales_sheet"]:
        event |= {"FOX-Mat": "300", "8.5x11, `matte`": "2", "qty": "1", "cells": "3"}
    assert_ledgers_match(Ledgers(make_sources(spark, tables)), tables)
