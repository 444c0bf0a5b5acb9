"""Test ingestion of wide CSV files against a character-by-character reference parser.

The files and the addresses in them are synthetic, and some are deliberately corrupted.
"""

import random
import re
from decimal import Decimal

import pytest

from lotbook.queries.sheets import ingest_count_files, ingest_sales_files
from lotbook.sources.sheet_files import (
    COUNT_FILES,
    SALES_FILES,
    ingest_files,
    parse_files,
)
from tests.plain_text import to_date, to_number, to_time, trim
from tests.support import assert_same_rows, read_tables, make_source_df, sorted_tuples

HEADERS = {
    "counts": ["Date of Inventory", "Timestamp", "Inventory Activity", "Notes"],
    "sales": [
        "Date of Sales",
        "Timestamp",
        "Email Address",
        "Event_ID",
        "Name of Event/ Venue",
        "Location (City)",
        "Total Sales($)",
        "(Total) Tabling and Additional Costs ($)",
        "Event Notes (weather, etc)",
    ],
}


def parse_csv_records(content):
    """Parse CSV content into records, returning an empty list if the quoting is malformed."""
    records = []
    fields = []
    field = ""
    state = "line_start"
    for char in [
        *re.findall(r"\r\n|.", content.removeprefix("\ufeff"), re.DOTALL),
        "\n",
    ]:
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "field_start"
        elif char in ("\n", "\r\n"):
            records += [] if state == "line_start" else [[*fields, field]]
            fields, field, state = [], "", "line_start"
        elif char == '"' and state != "plain":
            field = field + ('"' if state == "closed" else "")
            state = "quoted"
        elif char == '"' or state == "closed":
            return []
        else:
            field, state = field + char, "plain"
    return [] if state == "quoted" else records


def expected_lines(files, sheet):
    first_id_by_content, lines = {}, []
    for file in sorted(files, key=lambda file: file["file_id"]):
        if file["sheet"] == sheet:
            first_id_by_content.setdefault(file["content"], file["file_id"])
    for content, file_id in first_id_by_content.items():
        header, *rows = parse_csv_records(content) or [[]]
        for record_no, fields in enumerate(rows, 1):
            row_dict = dict(reversed(list(zip(header, fields))))
            record_date, event_id = to_date(row_dict.get(HEADERS[sheet][0])), trim(
                row_dict.get("Event_ID")
            )
            is_integer = re.fullmatch(r"[+-]?(\d+(\.0*)?|\.0+)", event_id)
            record = {
                "file_id": file_id,
                "record_no": record_no,
                "entered_at": to_time(row_dict.get("Timestamp")),
                "sales_date": record_date,
                "count_date": record_date,
                "event_id": int(Decimal(event_id)) if is_integer else None,
                "event_name": row_dict.get("Name of Event/ Venue") or None,
                "city": row_dict.get("Location (City)") or None,
                "inventory_activity": row_dict.get("Inventory Activity") or None,
            }
            lines += [
                record
                | {"column_no": column_no, "item": item, "qty": to_number(cell) or 0}
                for column_no, (item, cell) in enumerate(zip(header, fields), 1)
                if record_date
                and len(fields) == len(header)
                and item not in HEADERS[sheet]
            ]
    return lines


def make_malformed_files():
    valid_csv = (
        '\ufeff\n"Date of Sales",a,Event_ID,"8.5x11, ""matte""",'
        "Name of Event/ Venue,a,Event_ID,\r\n"
        '1/2/2025,1,7.0,2,"Fair,\r\n\n""big""",3,8,\n\r\n'
        ' 2/3/2020 ,x,nan,"4.5", Web\r ,,,9\n'
        '3/4/2025,"",,-1,"",5,1,""'
    )
    rng = random.Random(3)
    contents = [valid_csv, valid_csv]
    for _ in range(400):
        offset = rng.randrange(len(valid_csv))
        noise = rng.choice(['"', '""', ",", "\n", "\r", "\r\n", ""])
        contents.append(
            valid_csv[:offset] + noise + valid_csv[offset + rng.choice([0, 1, 999]) :]
        )
    return [
        {"file_id": -n, "sheet": "sales", "content": text}
        for n, text in enumerate(contents)
    ]


@pytest.mark.parametrize(
    "ingest, sheet", [(ingest_sales_files, "sales"), (ingest_count_files, "counts")]
)
def test_sample_file_ingestion_matches_reference_parser(
    spark, sample_dir, ingest, sheet
):
    expected = expected_lines(read_tables(sample_dir)["sheet_files"], sheet)
    assert expected
    assert_same_rows(ingest(spark, sample_dir), expected)


def test_malformed_file_ingestion_is_idempotent(spark, tmp_path):
    files_df = make_source_df(spark, "sheet_files", make_malformed_files())
    ingest_files(files_df.where("file_id < -200"), SALES_FILES, str(tmp_path))
    loaded = ingest_files(files_df, SALES_FILES, str(tmp_path))
    assert_same_rows(loaded["lines"], expected_lines(make_malformed_files(), "sales"))
    assert ingest_files(files_df, SALES_FILES, str(tmp_path)) == loaded


def test_rejects_include_reason_and_long_fields_are_fully_parsed(spark):
    header = "Date of Inventory,Notes,tape\n"
    contents = [
        "",
        header,
        header + '1/2/2025,"cut off',
        header
        + "1/2/2025,1\nsoon,,1\n"
        + '1/2/2025,"'
        + 'a ""b"",\n' * 100_000
        + '",5',
    ]
    files = [{"file_id": n, "content": content} for n, content in enumerate(contents)]
    parsed = parse_files(make_source_df(spark, "sheet_files", files), COUNT_FILES)
    assert sorted_tuples(parsed.lines, "file_id", "record_no", "item", "qty") == [
        (3, 3, "tape", 5)
    ]
    assert sorted_tuples(parsed.rejects) == [
        (0, None, "empty_file"),
        (2, None, "broken_quoting"),
        (3, 1, "wrong_field_count"),
        (3, 2, "bad_date"),
    ]
