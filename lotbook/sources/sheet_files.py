"""Ingest wide CSV files submitted by stalls, each with its own item columns.

Spark's CSV reader applies one schema to all files and tolerates malformed quoting. These files have
different headers and must be rejected when malformed, so they arrive as rows (``file_id, sheet,
content``) and are parsed with regular expressions, in parallel and without leaving the JVM.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.activities import STOCK_COUNT, SALES, Activity
from lotbook.functions.sql import literal
from lotbook.functions.text import number_or_zero, read_date, read_id, read_time
from lotbook.runtime import stage
from lotbook.sources.csv_records import BYTE_ORDER_MARK, FIELD, split_fields
from lotbook.sources.schemas import SOURCE_FIELDS
from lotbook.sources.store import WRITE_DATE_PARTITION, Change, TableStore

# All quantifiers are possessive, so long files are matched without backtracking or deep recursion.
_WELL_QUOTED_FILE = literal(rf"\A{FIELD}(?:(?:,|\r?\n){FIELD})*+\z")
_RECORD = literal(r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++')


class FileLayout(NamedTuple):
    """A file type: its ``sheet`` label, the activity defining its schema and the output columns."""

    sheet: str
    activity: Activity
    kept: tuple[str, ...]


SALES_FILES = FileLayout("sales", SALES, ("event_id", "event_name", "city"))
COUNT_FILES = FileLayout("counts", STOCK_COUNT, ("inventory_activity",))


class ParsedFiles(NamedTuple):
    """Parsed ``lines`` in long format, plus rejected files and records with their ``reason``."""

    lines: DataFrame
    rejects: DataFrame


def _parse_records(files_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return one typed row per record, or a single row for a file that is rejected entirely."""
    fields_by_name = {
        field.name: field
        for field in SOURCE_FIELDS[layout.activity.table]
        if field.header
    }
    date_col = layout.activity.date_column

    def raw_value_expr(name: str) -> str:
        return f"get(fields, int(array_position(header, {literal(fields_by_name[name].header)})) - 1)"

    def typed_value_expr(name: str) -> str:
        return (
            read_id(name)
            if fields_by_name[name].type == "bigint"
            else f"nullif({name}, '')"
        )

    known_headers = ", ".join(
        literal(field.header) for field in fields_by_name.values()
    )
    cells_expr = f"""filter(
        transform(header, (item, index) ->
            struct(index + 1 AS column_no, item AS item, get(fields, index) AS qty)),
        cell -> cell.item NOT IN ({known_headers})
    )"""
    records_expr = f"IF(is_well_quoted, regexp_extract_all(body, {_RECORD}, 0), NULL)"
    reason_expr = f"""CASE
        WHEN NOT is_well_quoted THEN 'broken_quoting'
        WHEN record IS NULL THEN 'empty_file'
        WHEN NOT is_complete THEN 'wrong_field_count'
        WHEN {read_date(date_col)} IS NULL THEN 'bad_date'
    END"""
    return (
        files_df.selectExpr(
            "file_id", f"regexp_replace(content, {BYTE_ORDER_MARK}, '') AS body"
        )
        .selectExpr("*", f"body RLIKE {_WELL_QUOTED_FILE} AS is_well_quoted")
        .selectExpr("* EXCEPT (body)", f"{records_expr} AS records")
        .selectExpr("*", f"{split_fields('get(records, 0)')} AS header")
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (record_no, record)"
        )
        .where("NOT record_no <=> 0")
        .selectExpr("*", f"{split_fields('record')} AS fields")
        .selectExpr(
            "*",
            "size(fields) = size(header) AS is_complete",
            *(
                f"{raw_value_expr(name)} AS {name}"
                for name in ("entry_time", date_col, *layout.kept)
            ),
        )
        .selectExpr(
            "file_id",
            "bigint(record_no) AS record_no",
            f"{reason_expr} AS reason",
            f"{read_time('entry_time')} AS entered_at",
            f"{read_date(date_col)} AS {date_col}",
            *(f"{typed_value_expr(name)} AS {name}" for name in layout.kept),
            f"{cells_expr} AS cells",
        )
    )


def parse_files(files_df: DataFrame, layout: FileLayout) -> ParsedFiles:
    """Parse and unpivot files into one line per valid record and item column."""
    records_df = stage(_parse_records(files_df, layout))
    lines_df = (
        records_df.where("reason IS NULL")
        .selectExpr("*", "inline(cells)")
        .selectExpr(
            "file_id",
            "record_no",
            "column_no",
            "entered_at",
            layout.activity.date_column,
            *layout.kept,
            "item",
            f"{number_or_zero('qty')} AS qty",
        )
    )
    rejects_df = records_df.where("reason IS NOT NULL").select(
        "file_id", "record_no", "reason"
    )
    return ParsedFiles(lines_df, rejects_df)


def load_new_files(
    store: TableStore, files_df: DataFrame, layout: FileLayout
) -> dict[str, Change]:
    """Return the changes that append files whose content is not yet loaded into ``store``.

    New files are deduplicated by content, keeping the lowest ``file_id``. The target tables are
    ``lines``, ``rejects`` and ``loaded_files``. Returns no changes if there are no new files.
    """
    files_df = files_df.where(f"sheet = {literal(layout.sheet)}")
    new_files_df = files_df.groupBy(expr("sha2(content, 256) AS digest")).agg(
        expr("min(file_id) file_id")
    )
    if "loaded_files" in store:
        new_files_df = new_files_df.join(store["loaded_files"], "digest", "left_anti")
    new_files_df = stage(new_files_df)
    if "loaded_files" in store and new_files_df.isEmpty():
        return {}
    parsed = parse_files(files_df.join(new_files_df, "file_id", "left_semi"), layout)
    tables = {
        "lines": parsed.lines,
        "rejects": parsed.rejects,
        "loaded_files": new_files_df,
    }
    return {
        table: Change.append(df, WRITE_DATE_PARTITION) for table, df in tables.items()
    }


def ingest_files(files_df: DataFrame, layout: FileLayout, path: str) -> TableStore:
    """Load ``files_df`` into the tables under ``path``, skipping files that are already loaded."""
    store = TableStore.open(files_df.sparkSession, path)
    changes = load_new_files(store, files_df, layout)
    return store.publish(changes) if changes else store
