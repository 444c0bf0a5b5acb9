"""Tests that the books match a full rebuild from the same sources after any posting sequence."""

import shutil
from datetime import date
from pathlib import Path

import pytest

import lotbook
from lotbook.activities import PRODUCTION, REWORK, SALES, Step
from lotbook.operators.validation import quarantine
from lotbook.plans.ledgers import Ledgers
from lotbook.plans.posting import Posting
from lotbook.sources.schemas import BOOK_FIELDS
from tests.bookkeeper import SHEETS
from tests.example import example_tables
from tests.messy import messy_tables
from tests.plain_text import to_date
from tests.support import (
    assert_books_match,
    assert_same_rows,
    make_sources,
    sorted_tuples,
)

TABLES = messy_tables(4)
MIDPOINT_STEP = (date(2026, 3, 14), PRODUCTION.priority)


def filter_through_step(tables, last_step):
    """Return the tables without rows after ``last_step``, keeping rows with unparseable dates."""
    filtered = dict(tables)
    for priority, (table, date_col, _) in enumerate(SHEETS):
        rows = tables[table]
        filtered[table] = [
            r for r in rows if (to_date(r[date_col]) or date.min, priority) <= last_step
        ]
    return filtered


def get_file_mtimes(path):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("built")
    lotbook.build_books(make_sources(spark, TABLES), str(path))
    return path


@pytest.fixture
def path(built, tmp_path):
    """Return the path to a per-test copy of the books built from all of ``TABLES``."""
    return str(shutil.copytree(built, tmp_path / "books"))


def test_initial_build_matches_reference(spark, path):
    assert_books_match(lotbook.open_books(spark, path), TABLES)


def test_build_writes_nothing_when_source_data_is_unchanged(spark, path):
    mtimes_before = get_file_mtimes(path)
    reordered_and_widened = [
        row | {"new_item": None} for row in TABLES["sales_sheet"][::-1]
    ]
    equivalent_tables = TABLES | {"sales_sheet": reordered_and_widened}
    lotbook.build_books(make_sources(spark, equivalent_tables), path)
    assert get_file_mtimes(path) == mtimes_before


def test_restored_books_match_restore_point_and_accept_new_postings(
    spark, path, tmp_path
):
    target = str(tmp_path / "restored")
    latest = lotbook.open_books(spark, path)
    restored = lotbook.restore_books(latest, target, MIDPOINT_STEP[0], "Production")
    assert_books_match(restored, filter_through_step(TABLES, MIDPOINT_STEP))

    uncommitted = Posting(Ledgers(make_sources(spark, TABLES)), restored).write(
        ("event_ledger",)
    )
    assert uncommitted["event_ledger"].count() > restored["event_ledger"].count()
    assert lotbook.open_books(spark, target) == restored

    mtimes_before = get_file_mtimes(target)
    posted = lotbook.post_books(make_sources(spark, TABLES), target)
    assert_books_match(posted, TABLES)
    assert mtimes_before.items() <= get_file_mtimes(target).items()
    old_files, new_files = (
        books["production_ledger"].inputFiles() for books in (restored, posted)
    )
    assert set(old_files) < set(new_files)


def test_books_match_reference_after_appends_and_rollbacks(spark, tmp_path):
    cutoffs = [
        (2025, 9, 1, 0),
        (2026, 3, 14, 1),
        (2026, 6, 30, 3),
        (2026, 3, 14, 3),
        (2027, 1, 1, 0),
    ]
    for *date_parts, priority in cutoffs:
        tables = filter_through_step(TABLES, (date(*date_parts), priority))
        sources = make_sources(spark, tables)
        books = lotbook.build_books(sources, str(tmp_path))
        assert_books_match(books, tables)
        assert_same_rows(
            books["quarantine"], quarantine(sources, items=Ledgers(sources).items)
        )


def test_new_row_without_date_only_updates_quarantine(spark, path):
    tables = TABLES | {"production_log": [*TABLES["production_log"], {"row_no": 1}]}
    books = lotbook.post_books(make_sources(spark, tables), path)
    assert ("bad_date",) in sorted_tuples(
        books["quarantine"].where("row_id = 1"), "problem"
    )
    assert_books_match(books, TABLES)


def test_restore_before_first_activity_returns_opening_stock(spark, path, tmp_path):
    latest = lotbook.open_books(spark, path)
    restored = lotbook.restore_books(
        latest, str(tmp_path / "new"), date(2020, 1, 1), "Sales"
    )
    assert_books_match(restored, {"item_master": TABLES["item_master"]})
    assert lotbook.open_books(spark, path) == latest


def test_late_updated_and_deleted_rows_restate_from_first_changed_step(spark, path):
    late_row = {
        "row_no": 1,
        "rework_date": "3/14/2026",
        "input_item": "FOX-Mat",
        "qty": 5,
    }
    with_late_row = TABLES | {
        "rework_log": [*TABLES["rework_log"], late_row | {"output_item": "FOX-Frm"}]
    }
    posting = Posting(
        Ledgers(make_sources(spark, with_late_row)), lotbook.open_books(spark, path)
    )
    assert posting.first_changed_step == Step(date(2026, 3, 14), REWORK.priority)
    assert_books_match(posting.run(), with_late_row)

    lots = [lot | {"price_each": "$9"} for lot in TABLES["purchase_log"][::2]]
    corrected = filter_through_step(with_late_row, (date(2026, 6, 30), 0)) | {
        "purchase_log": lots
    }
    assert_books_match(
        lotbook.post_books(make_sources(spark, corrected), path), corrected
    )


def test_detects_quantity_moved_to_adjacent_item_column(spark, path):
    rows = TABLES["sales_sheet"]
    original_row = next(
        r for r in rows[::-1] if r["FOX-Stk"] and str(r["sales_date"]).endswith("2026")
    )
    updated_row = original_row | {"FOX-Stk": None, "elk-Stk": original_row["FOX-Stk"]}
    sheet = [updated_row if row is original_row else row for row in rows]
    sources = make_sources(spark, TABLES | {"sales_sheet": sheet})
    posting = Posting(Ledgers(sources), lotbook.open_books(spark, path))
    assert posting.first_changed_step == Step(
        to_date(original_row["sales_date"]), SALES.priority
    )


def test_reclassified_item_triggers_restatement_but_new_item_does_not(spark, path):
    new_item = {
        "row_no": 10**15,
        "item": "easel",
        "category": "Supplies",
        "input_product": True,
    }
    extended = TABLES | {"item_master": [*TABLES["item_master"], new_item]}
    posting = Posting(
        Ledgers(make_sources(spark, extended)), lotbook.open_books(spark, path)
    )
    assert posting.first_changed_step is None
    assert_books_match(posting.run(), extended)

    edits = [
        new_item | {"item": "ghost"},
        new_item | {"row_no": 10**16, "item": "Öwl-Stk"},
    ]
    reclassified = TABLES | {"item_master": TABLES["item_master"] + edits}
    assert_books_match(
        lotbook.post_books(make_sources(spark, reclassified), path), reclassified
    )


def test_recipe_change_recomputes_all_unit_costs(spark, path):
    changed = TABLES | {"bill_of_materials": TABLES["bill_of_materials"][1:]}
    assert_books_match(lotbook.post_books(make_sources(spark, changed), path), changed)


def test_quarantine_stores_reasons_and_raw_values_but_no_email_addresses(spark, path):
    quarantine_df = lotbook.open_books(spark, path)["quarantine"]
    problems = {problem for (problem,) in sorted_tuples(quarantine_df, "problem")}
    assert {"bad_date", "before_opening", "unknown_output"} < problems
    assert not quarantine_df.where("contains(raw_values, '2/30/2025')").isEmpty()
    assert quarantine_df.where("contains(raw_values, '@')").isEmpty()


def test_post_books_requires_initialized_books(spark, tmp_path):
    sources = make_sources(spark, example_tables())
    path = str(tmp_path)
    with pytest.raises(lotbook.BooksNotFoundError):
        lotbook.post_books(sources, path)

    initial_books = lotbook.initialize_books(sources, path)
    row_counts = dict(
        sorted_tuples(lotbook.control_totals(initial_books), "table_name", "row_count")
    )
    opening_counts = {
        "item_dimension": 10,
        "current_inventory": 10,
        "inventory_history": 10,
    }
    assert row_counts == dict.fromkeys(BOOK_FIELDS, 0) | opening_counts

    posted = lotbook.post_books(sources, path, strict=True)
    assert_books_match(posted, example_tables())
    assert lotbook.initialize_books(sources, path) == posted


def test_strict_posting_rejects_invalid_data_and_writes_nothing(spark, tmp_path):
    with pytest.raises(lotbook.PostingRefusedError) as exc_info:
        lotbook.build_books(make_sources(spark, TABLES), str(tmp_path), strict=True)
    expected_problems = {"unreadable_dates", "unknown_rework_outputs", "shortages"}
    assert set(exc_info.value.problems) == expected_problems
    assert not get_file_mtimes(tmp_path)
