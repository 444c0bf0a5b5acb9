"""Tests for reading CSV sheets and for building and exporting books through the CLI."""

import csv

import pytest

from lotbook import Sources, csv_sources, open_books
from lotbook.cli import main
from lotbook.sources.schemas import SOURCE_FIELDS
from lotbook.sources.tables import MissingColumnsError
from tests.example import example_tables
from tests.support import (
    assert_books_match,
    sorted_tuples,
)


def write_sheets(directory, tables):
    for table, rows in tables.items():
        headers = {field.name: field.header for field in SOURCE_FIELDS[table]}
        headers |= {name: name for row in rows for name in row if name not in headers}
        columns = [name for name, header in headers.items() if header][::-1]
        with open(
            directory / f"{table}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file).writerows(
                map(row.get, columns) for row in [headers, *rows]
            )


def test_cli_end_to_end_with_csv_sources(spark, tmp_path, capsys):
    write_sheets(tmp_path, example_tables())
    sheets_dir = str(tmp_path)
    books_dir = str(tmp_path / "books")
    assert main(["post", sheets_dir, books_dir, "--csv"]) == 1
    assert "no books are set up" in capsys.readouterr().err

    assert main(["init", sheets_dir, books_dir, "--csv"]) == 0
    assert main(["post", sheets_dir, books_dir, "--csv", "--strict"]) == 0
    assert_books_match(open_books(spark, books_dir), example_tables())
    assert main(["audit", books_dir]) == 0

    restored_dir = str(tmp_path / "past")
    assert (
        main(
            [
                "restore",
                books_dir,
                restored_dir,
                "2025-01-03",
                "--activity",
                "Production",
            ]
        )
        == 0
    )
    assert main(["export", restored_dir, str(tmp_path / "export")]) == 0
    export_file = tmp_path / "export" / "production_lots" / "part-00000000.csv"
    assert export_file.read_text().splitlines()[:2] == [
        "Batch_ID,Timestamp,Date of Production,Item,Cost,Qty,Status",
        "1,,2025-01-03,FOX-Mat,4.8500,1,Active",
    ]
    assert (
        main(["refresh", sheets_dir, restored_dir, str(tmp_path / "export"), "--csv"])
        == 0
    )
    assert export_file.read_text().splitlines()[1].endswith("Cannibalized")

    aging_dir = str(tmp_path / "aging")
    options = ["--books", books_dir, "--csv", "--as-of", "2025-01-12"]
    assert main(["report", "stock_aging", sheets_dir, aging_dir, *options]) == 0
    assert sorted_tuples(spark.read.parquet(aging_dir), "max(oldest_days)") == [(10,)]
    assert main(["snapshot", books_dir, str(tmp_path / "runs"), "1", "2"]) == 0
    assert sorted_tuples(spark.read.parquet(str(tmp_path / "runs")), "sum(qty)") == [
        (30 + 50,)
    ]


def test_cli_writes_report(spark, sample_dir, tmp_path):
    assert main(["report", "unpivot_bom", sample_dir, str(tmp_path / "bom")]) == 0
    assert "component" in spark.read.parquet(str(tmp_path / "bom")).columns


def test_multi_file_sheet_preserves_row_order_and_item_names(spark, tmp_path):
    sheet_dir = tmp_path / "count_sheet.csv"
    sheet_dir.mkdir()
    header = 'Timestamp,Date of Inventory,Inventory Activity,tape,Tape,"8.5x11, matte",notes\n'
    (sheet_dir / "2.csv").write_text(header + ",1/3/2025,,5,6,7,8\n" * 50)
    (sheet_dir / "1.csv").write_text(header + ',1/2/2025,"two\nlines",1,2,3,4\n')
    rows = sorted_tuples(
        csv_sources(spark, str(tmp_path))["count_sheet"], "row_no", "other_cells"
    )
    assert [row_no for row_no, _ in rows] == list(range(1, 52))
    cells = {cell["item"]: cell["qty"] for cell in rows[0][1]}
    assert cells == {"tape": "1", "Tape": "2", "8.5x11, matte": "3", "notes": "4"}


def test_missing_columns_raise_descriptive_error(spark, tmp_path):
    (tmp_path / "rework_log.csv").write_text(
        "Cannibal_ID,Timestamp,Input Item,Output Item,Qty\n"
    )
    with pytest.raises(MissingColumnsError, match="Date of Cannibalization"):
        csv_sources(spark, str(tmp_path))["rework_log"]
    with pytest.raises(MissingColumnsError, match="category, reorder_stock_level"):
        Sources.frames(spark, stock_levels=spark.range(1).toDF("row_no"))[
            "stock_levels"
        ]
