"""Compare approximate reports with exact values, and restatements with two reference builds."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from lotbook.queries import analysis, books, sheets
from tests.bookkeeper import OPENING_DATE, SHEETS, ReferenceBookkeeper
from tests.plain_text import to_date, to_time, trim
from tests.support import assert_same_rows, read_tables, sorted_tuples


@pytest.fixture(scope="module")
def tables(messy_dir):
    return read_tables(messy_dir)


@pytest.fixture(scope="module")
def keeper(tables):
    return ReferenceBookkeeper(tables)


def assert_quantiles(values, probabilities, estimates):
    for probability, estimate in zip(probabilities, estimates, strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (probability + 0.01) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (probability - 0.01) * len(
            values
        )


def test_shelf_time_quantiles(spark, messy_dir, keeper):
    production_dates = {
        unit["batch_id"]: unit["made_date"] for unit in keeper.books["production_units"]
    }
    shelf_days = defaultdict(list)
    for sale in keeper.books["event_sales_ledger"]:
        if sale["batch_id"]:
            shelf_days[sale["subcategory"]].append(
                (sale["sales_date"] - production_dates[sale["batch_id"]]).days
            )
    actual = sorted_tuples(analysis.shelf_time_quantiles(spark, messy_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(shelf_days[key]) for key in shelf_days
    }
    for subcategory, _, *quantiles in actual:
        assert_quantiles(shelf_days[subcategory], (0.5, 0.9, 0.99), quantiles)


def test_entry_lag_quantiles(spark, messy_dir, tables):
    lags = defaultdict(list)
    for table, date_col, _ in SHEETS:
        for row in tables[table]:
            event_date = to_date(row[date_col])
            entered_at = to_time(row["entry_time"])
            if event_date and entered_at and event_date > OPENING_DATE:
                lags[table, event_date.replace(day=1)].append(
                    (entered_at.date() - event_date).days
                )
    actual = sorted_tuples(sheets.entry_lag_quantiles(spark, messy_dir))
    assert {row[:2]: row[2:4] for row in actual} == {
        k: (len(v), max(v)) for k, v in lags.items()
    }
    for row in actual:
        assert_quantiles(lags[row[:2]], (0.5, 0.95, 0.98), row[4:])


def test_distinct_item_counts_are_exact_at_low_cardinality(spark, messy_dir, keeper):
    items = defaultdict(list)
    for line in keeper.books["unpivot_sales"]:
        for month in (
            (line["sales_date"].replace(day=1), None) if line["qty"] > 0 else ()
        ):
            items[trim(line["city"]).lower() or None, month].append(line["item"])
    actual = {
        row[:2]: row[2:]
        for row in sorted_tuples(analysis.distinct_items_sold(spark, messy_dir))
    }
    assert actual == {
        group: (len(sold), len(set(sold))) for group, sold in items.items()
    }


def test_late_arriving_rows_restate_cost_of_posted_sales(
    spark, messy_dir, tables, keeper
):
    as_of_tables = dict(tables)
    cutoff_date = date(2026, 6, 30)
    for table, date_col, _ in SHEETS:
        entries = [
            (to_time(row["entry_time"]), row)
            for row in tables[table]
            if to_date(row[date_col])
        ]
        as_of_tables[table] = [
            row
            for ts, row in entries
            if (ts.date() if ts else to_date(row[date_col])) <= cutoff_date
        ]
    totals_by_line = defaultdict(Counter)
    for version, ledgers in (
        ("old", ReferenceBookkeeper(as_of_tables).books),
        ("new", keeper.books),
    ):
        for sale in ledgers["event_sales_ledger"]:
            totals = totals_by_line[sale["row_no"], sale["item"], sale["sales_date"]]
            totals[f"{version}_qty"] += sale["qty"]
            totals[f"{version}_value"] += sale["qty"] * (sale["cost"] or 0)
    expected = [
        (
            *line_key,
            sums["old_qty"],
            sums["new_qty"],
            sums["old_value"],
            sums["new_value"],
        )
        for line_key, sums in sorted(totals_by_line.items())
        if line_key[0] in {row["row_no"] for row in as_of_tables["sales_sheet"]}
        and (sums["old_qty"], sums["old_value"]) != (sums["new_qty"], sums["new_value"])
    ]
    assert expected
    assert sorted_tuples(books.restate_late_activity(spark, messy_dir)) == expected


def test_inventory_export_has_row_numbers_and_iso_dates(spark, messy_dir, keeper):
    def sort_key(row):
        return [
            (row[name] is None, row[name])
            for name in ("item", "purchase_id", "batch_id")
        ]

    expected = [
        row
        | {"position": position, "date_text": row["stock_date"].isoformat()}
        | {"time_text": row["entered_at"] and row["entered_at"].isoformat()}
        for position, row in enumerate(
            sorted(keeper.books["current_inventory"], key=sort_key), 1
        )
    ]
    assert_same_rows(books.export_books_csv(spark, messy_dir), expected)
