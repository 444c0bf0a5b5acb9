"""Test that streaming results match batch results regardless of batching, order or replays."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from lotbook import open_books
from lotbook.cli import main
from lotbook.queries import streams
from lotbook.streaming.totals import start_latest_counts_stream
from tests.bookkeeper import SHEETS
from tests.duck import DuckDbResults
from tests.messy import messy_tables
from tests.support import assert_books_match, assert_same_rows, write_tables
from tests.test_sheet_files import expected_lines, make_malformed_files

TABLES = messy_tables(1) | {"sheet_files": make_malformed_files()}
STREAMED_TABLES = [table for table, _, _ in SHEETS] + ["sheet_files"]


def write_input_batches(input_dir, parts=3):
    """Write the tables in interleaved batches so that every batch contains backdated rows."""
    for part in reversed(range(parts)):
        batch_tables = {table: TABLES[table][part::parts] for table in STREAMED_TABLES}
        initial_tables = TABLES if part == parts - 1 else {}
        yield write_tables(input_dir, initial_tables | batch_tables, f"part-{part}")


def uncommit_last_batch(path):
    """Delete the last checkpoint commit to simulate a crash after publishing and force a replay."""
    commits_dir = Path(path) / "_stream" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def run_streaming_query(spark, query, tmp_path):
    output_dir = str(tmp_path / "out")
    for input_dir in write_input_batches(tmp_path / "in"):
        query(spark, input_dir, output_dir)
        uncommit_last_batch(output_dir)
        result_df = query(spark, input_dir, output_dir)
    return result_df


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_daily_item_sales,
        streams.stream_latest_counts,
        streams.stream_rework_requests,
    ],
)
def test_streaming_aggregates_match_duckdb(spark, messy_dir, tmp_path, query):
    assert_same_rows(
        run_streaming_query(spark, query, tmp_path),
        DuckDbResults(messy_dir)[query.__name__],
    )


def test_sales_files_are_deduplicated_across_micro_batches(spark, tmp_path):
    groups = defaultdict(list)
    for line in expected_lines(TABLES["sheet_files"], "sales"):
        if line["qty"] > 0:
            groups[line["sales_date"].replace(day=1), line["item"]].append(line)
    expected = [
        {
            "month": month,
            "item": item,
            "qty": sum(line["qty"] for line in lines),
            "files": len({line["file_id"] for line in lines}),
        }
        for (month, item), lines in groups.items()
    ]
    assert_same_rows(
        run_streaming_query(spark, streams.stream_sales_files, tmp_path), expected
    )


def test_streamed_books_match_full_rebuild(spark, tmp_path):
    books_dir = str(tmp_path / "books")
    for input_dir in write_input_batches(tmp_path / "in", parts=2):
        assert main(["stream", input_dir, books_dir]) == 0
    streamed_books = open_books(spark, books_dir)
    assert_books_match(streamed_books, TABLES)

    uncommit_last_batch(f"{books_dir}/received")
    assert main(["stream", input_dir, books_dir]) == 0
    assert open_books(spark, books_dir) == streamed_books
