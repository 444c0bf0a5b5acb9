"""Tests that incremental postings limit I/O to changed data and preserve the books' rules."""

import os
import re
from datetime import date
from decimal import Decimal

import pytest

import lotbook
from lotbook import Rules, Sources
from lotbook.activities import ACTIVITIES, SALES, Step
from lotbook.operators.stock import STOCK_KEY
from lotbook.plans import layout
from lotbook.queries import analysis, stock
from lotbook.sources.schemas import BOOK_FIELDS
from tests.bookkeeper import ReferenceBookkeeper
from tests.example import example_tables
from tests.support import (
    assert_books_match,
    assert_same_rows,
    make_sources,
    sorted_tuples,
    write_tables,
)


def make_sticker_activity(row_id, day, qty_bought, qty_sold):
    """Return source rows for one sticker purchase and one sticker sale."""
    lot = {
        "purchase_id": row_id,
        "purchase_date": day,
        "item": "FOX-Stk",
        "status": "Active",
    }
    return {
        "purchase_log": [
            lot | {"quantity_bought": Decimal(qty_bought), "price_each": "1"}
        ],
        "sales_sheet": [
            {"row_no": row_id, "sales_date": day, "FOX-Stk": str(qty_sold)}
        ],
    }


def concat_tables(*parts):
    return {
        name: [row for part in parts for row in part.get(name, [])] for name in parts[0]
    }


def rows_written(spark, before, after, table):
    new_files = set(after[table].inputFiles()) - set(before[table].inputFiles())
    return spark.read.parquet(*new_files).count() if new_files else 0


def test_daily_posting_reads_only_new_files_and_rewrites_only_open_partitions(
    spark, tmp_path
):
    history = [
        make_sticker_activity(100 + n, f"{n % 6 + 2}/{n // 6 + 1}/2025", 6, 12)
        for n in range(60)
    ]
    initial = concat_tables(example_tables(), *history)
    increment = make_sticker_activity(900, "8/1/2025", 5, 2)
    increment["sales_sheet"] += [{"row_no": 901, "sales_date": "someday"}]
    source_dir = write_tables(tmp_path / "sheets", initial)
    path = str(tmp_path / "books")
    before = lotbook.build_books(Sources.parquet(spark, source_dir), path)

    # Zero out the Parquet data pages of the old activity files so that reading any row fails.
    for activity in ACTIVITIES:
        file = tmp_path / "sheets" / f"{activity.table}.parquet" / "part-0.parquet"
        stat, data = file.stat(), file.read_bytes()
        footer_size = 8 + int.from_bytes(data[-8:-4], "little")
        file.write_bytes(
            data[:4] + bytes(len(data) - 4 - footer_size) + data[-footer_size:]
        )
        os.utime(file, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    write_tables(tmp_path / "sheets", increment, "part-1")
    after = lotbook.post_books(Sources.parquet(spark, source_dir), path)

    assert_books_match(after, concat_tables(initial, increment))
    assert sorted_tuples(
        after["quarantine"].where("problem = 'bad_date'"), "row_id"
    ) == [(901,)]
    assert before["purchase_ledger"].count() == 69
    written_counts = {
        table: rows_written(spark, before, after, table) for table in BOOK_FIELDS
    }
    assert written_counts == dict.fromkeys(BOOK_FIELDS, 0) | {
        "event_ledger": 1,
        "purchase_ledger": 1,
        "event_sales_ledger": 1,
        "current_inventory": 1,
        "inventory_history": 2,
    }

    next_increment = make_sticker_activity(902, "8/2/2025", 1, 3)
    write_tables(tmp_path / "sheets", next_increment, "part-2")
    latest = lotbook.post_books(Sources.parquet(spark, source_dir), path)
    assert_books_match(latest, concat_tables(initial, increment, next_increment))
    assert rows_written(spark, after, latest, "purchase_ledger") == 2
    assert set(before["purchase_ledger"].inputFiles()) < set(
        latest["purchase_ledger"].inputFiles()
    )

    since_july = layout.posted_from(
        "event_sales_ledger", Step(date(2025, 7, 3), SALES.priority)
    )
    plan = (
        latest.where("event_sales_ledger", since_july)._jdf.queryExecution().toString()
    )
    assert re.search(r"PartitionFilters: \[[^\]]*part#\d+ >= 2025-07", plan)


def test_rules_persist_and_strict_mode_detects_existing_problems(spark, tmp_path):
    tables, path = example_tables(), str(tmp_path)
    tables["production_log"].append({"row_no": 9, "production_date": "soon"})
    books = lotbook.build_books(
        make_sources(spark, tables), path, Rules(date(2025, 1, 2))
    )
    assert books["purchase_ledger"].count() == 4
    assert lotbook.post_books(make_sources(spark, tables), path) == books

    for source_tables in (
        tables,
        concat_tables(tables, make_sticker_activity(50, "2/1/2025", 1, 1)),
    ):
        with pytest.raises(lotbook.PostingRefusedError) as exc_info:
            lotbook.build_books(make_sources(spark, source_tables), path, strict=True)
        assert set(exc_info.value.problems) == {"unreadable_dates", "shortages"}
    assert lotbook.open_books(spark, path) == books


def test_reports_and_snapshots_include_only_posted_data(spark, tmp_path):
    posted = example_tables()
    path = str(tmp_path / "books")
    posted["count_sheet"] = [{"row_no": 1, "count_date": "1/6/2025", "FOX-Stk": "5"}]
    books = lotbook.build_books(make_sources(spark, posted), path)
    unposted = {
        "count_sheet": [{"row_no": 2, "count_date": "3/1/2025", "FOX-Stk": "14"}]
    }
    source_dir = write_tables(
        tmp_path,
        concat_tables(posted, make_sticker_activity(50, "2/1/2025", 10, 1), unposted),
    )

    shrinkage = stock.shrinkage_by_category(spark, source_dir, books_dir=path)
    assert sorted_tuples(shrinkage) == [(date(2025, 1, 1), "Sticker", 1, 0, 1, 0)]
    assert analysis.lot_trace(spark, source_dir, books_dir=path).count() == 9

    stickers = lotbook.stock_after_runs(books, [6, 0, 1, 1]).where("item = 'FOX-Stk'")
    assert sorted_tuples(
        stickers, "run_id", "day(snapshot_date)", "purchase_id", "qty"
    ) == [
        (0, 31, None, 0),
        (1, 2, None, 0),
        (1, 2, 5, 5),
        (6, 6, None, -1),
        (6, 6, 5, 0),
        (6, 6, 9, 6),
    ]


def test_carried_books_allow_recipe_and_label_changes_but_reject_reclassification(
    spark, tmp_path
):
    tables = example_tables()
    path = str(tmp_path / "new")
    prior_books = lotbook.build_books(
        make_sources(spark, tables), str(tmp_path / "old")
    )
    lotbook.carry_forward_books(prior_books, date(2025, 1, 2), path)
    lotbook.post_books(make_sources(spark, tables), path)

    tables["bill_of_materials"].pop()
    tables["item_master"][8]["subcategory"] = "Mounts"
    inventory = lotbook.post_books(make_sources(spark, tables), path)[
        "current_inventory"
    ]
    actual = inventory.select(*STOCK_KEY, "subcategory", "qty", "cost")
    assert_same_rows(actual, ReferenceBookkeeper(tables).books["current_inventory"])

    tables["item_master"][8]["input_product"] = False
    with pytest.raises(
        lotbook.PostingRefusedError, match="1 reclassified carried items"
    ):
        lotbook.post_books(make_sources(spark, tables), path)
