"""Tests that malformed CSV (synthetic here) is accounted for and never partially posted."""

import csv
import io
import json
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from lotbook import PostingRefusedError, build_books, csv_sources, ingest_exports
from lotbook.queries import sheets, stock
from lotbook.sources.csv_records import split_path
from lotbook.sources.schemas import SHEETS, SOURCE_FIELDS, WIDE_SHEETS
from lotbook.sources.store import TableStore
from tests.example import example_tables
from tests.plain_text import to_date, to_number
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    read_tables,
    settings,
    make_source_df,
    sorted_tuples,
    write_tables,
)
from tests.test_csv import write_sheets

COUNTS_HEADER = "Timestamp,Date of Inventory,Inventory Activity,BOARD,SLEEVE\n"


def make_export_rows(*files):
    return [
        dict(file_id=n, sheet=sheet, content=text)
        for n, (sheet, text) in enumerate(files)
    ]


def test_malformed_records_are_quarantined_without_affecting_stock(spark, tmp_path):
    tables = example_tables()
    lots = tables["purchase_log"]
    invalid_id_lots = [lots[0], lots[1] | {"purchase_id": ""}]
    write_sheets(tmp_path, tables | {"purchase_log": lots + invalid_id_lots})
    records = [
        ",1/6/2025,,5,4",
        ",1/7/2025,a,b,1,1",
        ",1/8/2025,",
        ',1/9/2025,"open,2,2',
        ",,,3,3",
    ]
    (tmp_path / "count_sheet.csv").write_text(COUNTS_HEADER + "\n".join(records))
    sources = csv_sources(spark, str(tmp_path))
    books_dir = str(tmp_path / "books")

    books = build_books(sources, books_dir)
    assert sorted_tuples(books["count_lines"], "item", "qty") == [
        ("BOARD", 5),
        ("SLEEVE", 4),
    ]
    assert books["purchase_ledger"].count() == len(lots)
    rejected_df = books["quarantine"].where("row_id IS NULL")
    rejected_rows = sorted_tuples(rejected_df, "source", "problem", "raw_values")
    assert [
        (problem, json.loads(raw)["text"]) for _, problem, raw in rejected_rows[:4]
    ] == [
        ("broken_quoting", records[4]),
        ("broken_quoting", records[3]),
        ("too_long", records[1]),
        ("too_short", records[2]),
    ]
    assert [problem for _, problem, _ in rejected_rows[4:]] == ["bad_id", "repeated_id"]
    with pytest.raises(PostingRefusedError, match="6 rejected records"):
        build_books(sources, books_dir, strict=True)


def test_file_is_split_across_tasks_inside_quoted_fields(spark, tmp_path):
    notes = [f'line\r\n\n"{n}",' * (n % 3) for n in range(60)]
    records = (f'{n},"{note.replace('"', '""')}"\r\n\n' for n, note in enumerate(notes))
    (tmp_path / "a.csv").write_bytes(
        ("n,note\n" + "".join(records)).encode("utf-8-sig")
    )
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.files.maxPartitionBytes": "200"}
    ):
        parsed = split_path(spark, str(tmp_path), "any")
        actual = sorted_tuples(parsed.records, "record_no", "header", "fields")
    assert actual == [
        (n + 1, ["n", "note"], [str(n), note]) for n, note in enumerate(notes)
    ]


def test_each_record_is_loaded_or_rejected_exactly_once(spark, tmp_path):
    counts_csv = "\N{BYTE ORDER MARK}Date of Inventory,tape,,tape,Tape\r\n"
    counts_csv += '1/2/2025,1,9,"2.5",x\r\n\r\n,,,,'
    purchases_csv = "Quantity Bought,Purchase_ID\n4,700.0\n5, 700\n6,.0\n7\n8,9,10\n,-3"
    files = make_export_rows(
        ("count_sheet", counts_csv),
        ("count_sheet", counts_csv),
        ("Count_Sheet", counts_csv),
        ("count_sheet", 'Date of Inventory,tape\n1/3/2025,1\n1/4/2025,5"'),
        ("count_sheet", ""),
        ("count_sheet", "Notes,Notes\na,7"),
        ("purchase_log", purchases_csv),
        ("rework_log", "Qty\n2.0\n2.5"),
        ("item_master", 'Key,Final Product,Input Product\n"", TRUE ,yes'),
    )
    input_dir = write_tables(tmp_path, {"sheet_exports": files})
    output_dir = str(tmp_path / "out")
    assert sorted_tuples(
        sheets.ingest_sheet_exports(spark, input_dir, output_dir).drop("sheet")
    ) == [
        (0, 1, "loaded", 1, date(2025, 1, 2), Decimal("3.5")),
        (0, 2, "loaded", 2, None, 0),
        (1, 0, "repeated_file", None, None, None),
        (2, 0, "unknown_sheet", None, None, None),
        (3, 0, "broken_quoting", None, None, None),
        (5, 1, "loaded", 3, None, 0),
        (6, 1, "loaded", 700, None, 4),
        (6, 2, "repeated_id", None, None, None),
        (6, 3, "bad_id", None, None, None),
        (6, 4, "too_short", None, None, None),
        (6, 5, "too_long", None, None, None),
        (6, 6, "loaded", -3, None, None),
        (7, 1, "loaded", 1, None, 2),
        (7, 2, "loaded", 2, None, None),
        (8, 1, "loaded", 1, None, None),
    ]
    store = TableStore.open(spark, output_dir)
    assert sorted_tuples(store["item_master"]) == [
        (1, None, None, None, None, True, None)
    ]
    assert sorted_tuples(store["rejects"].where("file_id = 3"), "text") == [
        (files[3]["content"],)
    ]
    assert (
        ingest_exports(make_source_df(spark, "sheet_exports", files), output_dir)
        == store
    )


def parse_date_and_quantity(sheet, header, record):
    """Parse the date and quantity from a loaded record."""
    known_headers = {field.header for field in SOURCE_FIELDS[sheet]}
    raw_values = {
        name: record[header.index(name)] for name in known_headers if name in header
    }
    day = next(
        (
            to_date(raw_values[name])
            for name in raw_values
            if name.startswith("Date of")
        ),
        None,
    )
    if sheet in WIDE_SHEETS:
        cells = (
            text
            for name, text in zip(header, record)
            if name and name not in known_headers
        )
        return day, sum(to_number(text) or 0 for text in cells)
    quantities = (
        raw_values[name] for name in raw_values if name.startswith(("Qty", "Quantity"))
    )
    qty = next(map(to_number, quantities), None)
    return day, None if sheet == "rework_log" and qty and qty % 1 else qty


def reference_ingest(files):
    seen_files = set()
    seen_purchase_ids = set()
    loaded_counts = Counter()
    for file_id, sheet, content in sorted(
        (f["file_id"], f["sheet"], f["content"]) for f in files
    ):
        body = content.removeprefix("\N{BYTE ORDER MARK}")
        file_errors = {
            "unknown_sheet": sheet not in SHEETS,
            "repeated_file": (sheet, content) in seen_files,
            "broken_quoting": '"'
            in re.sub(r'(?<![^,\n])"(?:[^"]|"")*+"(?=,|\r?\n|\Z)', "", body),
        }
        seen_files.add((sheet, content))
        if any(file_errors.values()):
            yield file_id, 0, sheet, next(
                filter(file_errors.get, file_errors)
            ), None, None, None
            continue
        header, *records = list(
            filter(None, csv.reader(io.StringIO(body, newline="")))
        ) or [[]]
        for record_no, record in enumerate(records, 1):
            outcome = "loaded"
            row_id = loaded_counts[sheet] + 1
            if len(record) != len(header):
                outcome = "too_short" if len(record) < len(header) else "too_long"
            elif sheet == "purchase_log":
                raw_id = (
                    record[header.index("Purchase_ID")]
                    if "Purchase_ID" in header
                    else ""
                )
                id_match = re.fullmatch(
                    r"([+-]?[0-9]+)(\.0*)?", raw_id.strip(" \t\r\n")
                )
                row_id = (
                    int(id_match[1])
                    if id_match and -(2**63) <= int(id_match[1]) < 2**63
                    else None
                )
                if row_id is None or row_id in seen_purchase_ids:
                    outcome = "bad_id" if row_id is None else "repeated_id"
                seen_purchase_ids.add(row_id)
            loaded_counts[sheet] += outcome == "loaded"
            parsed = (
                (row_id, *parse_date_and_quantity(sheet, header, record))
                if outcome == "loaded"
                else ()
            )
            yield file_id, record_no, sheet, outcome, *(parsed or [None] * 3)


def test_sample_export_ingestion_matches_reference(spark, sample_dir):
    expected = list(reference_ingest(read_tables(sample_dir)["sheet_exports"]))
    assert sorted_tuples(sheets.ingest_sheet_exports(spark, sample_dir)) == expected


def test_exports_and_source_tables_produce_same_reorder_plan(spark, tmp_path):
    write_sheets(tmp_path, example_tables())
    files = make_export_rows(
        *((name, (tmp_path / f"{name}.csv").read_bytes().decode()) for name in SHEETS)
    )
    files += [
        {"file_id": 99, "sheet": "count_sheet", "content": COUNTS_HEADER + ",1/6/2025,"}
    ]
    input_dir = write_tables(tmp_path, example_tables() | {"sheet_exports": files})
    reorder_df = stock.reorder_from_exports(spark, input_dir)
    assert_same_rows(
        reorder_df.drop("value", "shortfall", "queued"),
        stock.purchase_order(spark, input_dir),
    )
    assert sorted_tuples(
        reorder_df.where("queued"), "item", "is_total", "double(value)", "shortfall"
    ) == [
        ("FOX-Card", False, 0.85, 2),
        ("FOX-SumP", True, None, 3),
    ]
