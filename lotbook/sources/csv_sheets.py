"""Read source tables from spreadsheet exports, either loading or rejecting every record.

Exports are either files or table rows that each contain one file. Columns are resolved from each
file's own header. Rejected records are retained with their rejection reason and raw text, and are
never partially posted.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, explode, expr, lit

from lotbook.activities import ACTIVITIES, PURCHASE
from lotbook.functions.sql import literal
from lotbook.functions.text import normalize_text, read_id, read_number, trim_whitespace
from lotbook.operators.ordering import OrderedGroups
from lotbook.operators.skew import salted_join, without_broadcast, stage_keys
from lotbook.runtime import run_in_parallel, once, scratch_folder, stage
from lotbook.sources.csv_records import (
    SplitFiles,
    split_contents,
    split_fields,
    split_path,
)
from lotbook.sources.files import list_names
from lotbook.sources.schemas import (
    CELLS_COLUMN,
    SHEETS,
    SOURCE_FIELDS,
    WIDE_SHEETS,
    Field,
)
from lotbook.sources.store import Change, TableStore
from lotbook.sources.tables import MissingColumnsError, Sources, conform_to_schema

logger = logging.getLogger(__name__)

_POSTED_SHEETS = (
    "item_master",
    "bill_of_materials",
    *(activity.table for activity in ACTIVITIES),
)
_RECORD_KEY = ("file_id", "sheet", "record_no")


class CsvSources(Sources):
    """Source tables at ``<folder>/<table>.csv``, each a file or a directory read in name order.

    Malformed quoting rejects the affected record and the rest of its file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, self._read)
        self._folder = folder
        self._rejects: dict[str, DataFrame] = {}

    @once
    def rejects(self) -> DataFrame:
        """Rejected records from all sheets used to post the books."""
        readers = (partial(self.rejects_of, table) for table in _POSTED_SHEETS)
        return reduce(DataFrame.union, run_in_parallel(self.spark, *readers))

    def rejects_of(self, table: str) -> DataFrame:
        """Return the rejected records of one sheet, reading the sheet first if needed."""
        self.open(table)
        return self._rejects[table]

    def _read(self, table: str) -> DataFrame:
        path = f"{self._folder}/{table}.csv"
        parsed = split_path(self.spark, path, table)
        required = [
            f.header for f in SOURCE_FIELDS[table] if f.header and not f.optional
        ]
        missing_df = parsed.files.rows.select(
            explode(array_except(lit(required), "header"))
        )
        if missing := {header for (header,) in missing_df.distinct().collect()}:
            raise MissingColumnsError(
                path, [header for header in required if header in missing]
            )

        validated = _validate_records(parsed)
        malformed_df = parsed.broken_lines.selectExpr(
            "*", "'broken_quoting' AS outcome"
        )
        self._rejects[table] = _rejected_records(validated).unionByName(malformed_df)
        return stage(_to_typed_table(validated, table))


def csv_sources(spark: SparkSession, folder: str) -> Sources:
    """Return the source tables for a directory of CSV sheets."""
    return CsvSources(spark, folder)


def convert_to_parquet(spark: SparkSession, folder: str) -> str:
    """Convert the CSV sheets in ``folder`` to typed Parquet and return the scratch directory."""
    sources = CsvSources(spark, folder)
    output_dir = scratch_folder(spark, "sheets")
    file_names = list_names(spark, folder, "")

    def convert_table(table: str) -> None:
        sources[table].write.parquet(f"{output_dir}/{table}.parquet")
        if rejected_count := sources.rejects_of(table).count():
            logger.warning(
                "%d records of %s are malformed and left out", rejected_count, table
            )

    run_in_parallel(
        spark,
        *(
            partial(convert_table, table)
            for table in SHEETS
            if f"{table}.csv" in file_names
        ),
    )
    return output_dir


def ingest_exports(exports_df: DataFrame, path: str) -> TableStore:
    """Load ``exports_df`` (file_id, sheet, content) into the nine source tables under ``path``.

    Also writes ``loaded_records``, which maps each record to its ``row_id``, and ``rejects``.
    Duplicate files and files with an unknown sheet or malformed quoting are rejected entirely, as
    record 0. The load is idempotent: reloading the same files writes nothing.
    """
    store = TableStore.open(exports_df.sparkSession, path)
    files_df = stage(
        exports_df.selectExpr("file_id", "sheet", "sha2(content, 256) AS digest")
    )
    fingerprint = files_df.selectExpr("bit_xor(xxhash64(*))").first()[0]
    if "rejects" in store and store.notes["files"] == fingerprint:
        return store

    first_ids_df = files_df.groupBy("sheet", "digest").agg(
        F.min("file_id").alias("first_id")
    )
    outcome_expr = f"""CASE
        WHEN sheet NOT IN ({", ".join(map(literal, SHEETS))}) THEN 'unknown_sheet'
        WHEN file_id > first_id THEN 'repeated_file'
    END AS outcome"""
    files_df = stage(
        salted_join(files_df, first_ids_df, ["sheet", "digest"]).selectExpr(
            "file_id", outcome_expr
        )
    )
    accepted_df = without_broadcast(files_df.where("outcome IS NULL"))
    parsed = split_contents(exports_df.join(accepted_df, "file_id", "left_semi"))
    malformed_df = parsed.files.rows.where("first_broken IS NOT NULL")
    rejected_files_df = files_df.dropna().union(
        malformed_df.selectExpr("file_id", "'broken_quoting'")
    )
    # Stage the keys first. Otherwise Spark shuffles all contents before it sees how few files are
    # rejected, and a single task reads a scan task's entire output, regardless of partition count.
    rejected_ids_df = stage_keys(rejected_files_df.select("file_id"))
    rejected_files_df = (
        exports_df.join(rejected_ids_df, "file_id", "left_semi")
        .join(without_broadcast(rejected_files_df), "file_id")
        .selectExpr("file_id", "sheet", "0L AS record_no", "outcome", "content AS text")
    )

    validated = _validate_records(
        parsed._replace(
            texts=parsed.texts.join(rejected_ids_df, "file_id", "left_anti")
        )
    )

    def build_change(table: str) -> Change:
        return Change.overwrite(
            conform_to_schema(table, _to_typed_table(validated.of_sheet(table), table))
        )

    loaded_df = validated.texts.where("outcome = 'loaded'").select(
        *_RECORD_KEY, "row_id"
    )
    changes = {table: partial(build_change, table) for table in SHEETS} | {
        "loaded_records": Change.overwrite(loaded_df),
        "rejects": Change.overwrite(
            _rejected_records(validated).unionByName(rejected_files_df)
        ),
    }
    return store.draft(changes).commit(files=fingerprint)


def ingested_sources(store: TableStore) -> Sources:
    """Return the tables written by ``ingest_exports`` as sources for posting the books."""
    sources = Sources(store.version.spark, store.__getitem__)
    sources.rejects = store["rejects"]
    return sources


def _value(field: Field) -> str:
    """Return SQL for the typed value of ``field``, or null if empty, unparseable or missing."""
    index_expr = f"int(array_position(header, {literal(field.header)})) - 1"
    raw_value = f"nullif(get(fields, {index_expr}), '')"
    match field.type:
        case "boolean":
            return f"CASE {normalize_text(raw_value)} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case "bigint" if field.name.endswith("_id"):
            return f"IF({trim_whitespace(raw_value)} RLIKE '^[+-]?[0-9]', {read_id(raw_value)}, NULL)"
        case "bigint":
            return f"IF({read_number(raw_value)} % 1 = 0, bigint({read_number(raw_value)}), NULL)"
        case "string":
            return raw_value
    return read_number(raw_value)


def _validate_records(parsed: SplitFiles) -> SplitFiles:
    """Add an ``outcome`` to each record, and a ``row_id`` where the outcome is 'loaded'.

    Purchases use their natural key. Batch ids and costs depend on entry order, so records from
    other sheets are numbered in file order. Only their keys are sorted; the records, which may
    have thousands of fields, stay distributed across all tasks and are shuffled only as raw
    text.
    """
    is_purchase = f"sheet = {literal(PURCHASE.table)}"
    outcome_expr = f"""CASE
        WHEN size(fields) < width THEN 'too_short'
        WHEN size(fields) > width THEN 'too_long'
        WHEN {is_purchase} AND own_id IS NULL THEN 'bad_id'
    END AS outcome"""
    purchase_id_expr = (
        f"IF({is_purchase}, {_value(SOURCE_FIELDS[PURCHASE.table][0])}, NULL) AS own_id"
    )
    columns = parsed.texts.columns
    purchase_header_expr = f"IF({is_purchase}, header, NULL) AS header"
    checked_df = stage(
        parsed.files.attach(parsed.texts, "size(header) AS width", purchase_header_expr)
        .selectExpr("*", f"{split_fields('text')} AS fields")
        .selectExpr("*", purchase_id_expr)
        .selectExpr(*columns, "own_id", outcome_expr)
    )
    valid_df = checked_df.where("outcome IS NULL")

    purchases_df = valid_df.where(is_purchase)
    position_expr = "struct(file_id, record_no)"
    first_seen_df = purchases_df.groupBy("own_id").agg(
        expr(f"min({position_expr}) AS first")
    )
    keyed_purchases_df = salted_join(
        purchases_df, without_broadcast(first_seen_df), ["own_id"]
    ).selectExpr(
        *columns,
        f"IF({position_expr} = first, 'loaded', 'repeated_id') AS outcome",
        f"IF({position_expr} = first, own_id, NULL) AS row_id",
    )
    non_purchases_df = valid_df.where(f"NOT {is_purchase}")
    ordered_keys = OrderedGroups(
        non_purchases_df.select(*_RECORD_KEY), ["sheet"], ["file_id", "record_no"]
    )
    offsets_df = without_broadcast(ordered_keys.add_sums(earlier="1").rows)
    numbered_df = non_purchases_df.join(offsets_df, list(_RECORD_KEY)).selectExpr(
        *columns, "'loaded'", "earlier + 1"
    )
    invalid_df = checked_df.dropna(subset="outcome").selectExpr(
        *columns, "outcome", "NULL"
    )
    return parsed._replace(
        texts=stage(keyed_purchases_df.union(numbered_df).union(invalid_df))
    )


def _rejected_records(validated: SplitFiles) -> DataFrame:
    return validated.texts.where("outcome != 'loaded'").select(
        *_RECORD_KEY, "outcome", "text"
    )


def _to_typed_table(validated: SplitFiles, table: str) -> DataFrame:
    """Build a typed table from loaded records, packing a wide sheet's extra columns into cells."""
    key_field, *fields = SOURCE_FIELDS[table]
    columns = [f"{_value(field)} AS {field.name}" for field in fields if field.header]
    if table in WIDE_SHEETS:
        known_headers = ", ".join(
            literal(field.header) for field in fields if field.header
        )
        cells_expr = "zip_with(header, fields, (item, qty) -> struct(item, nullif(qty, '') AS qty))"
        columns.append(
            f"filter({cells_expr}, cell -> cell.item NOT IN ('', {known_headers})) AS {CELLS_COLUMN}"
        )
    loaded_df = validated.records.where("outcome = 'loaded'")
    return loaded_df.selectExpr(f"row_id AS {key_field.name}", *columns)
