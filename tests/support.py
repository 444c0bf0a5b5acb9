"""Test helpers for building small inputs and comparing results."""

import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotbook.runtime import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from lotbook.sources.schemas import BOOK_FIELDS, SOURCE_FIELDS, schema_ddl
from lotbook.sources.tables import Sources
from tests.bookkeeper import ReferenceBookkeeper

# Spark config that forces tiny test tables through the code paths for large, skewed data.
LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS: "12",
    MAX_BROADCAST_BYTES: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def make_df(spark, schema, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    table = pa.Table.from_pylist(records, schema=to_arrow_schema(struct))
    return spark.createDataFrame(table if records else [], struct)


def _source_schema(table, rows) -> StructType:
    struct = StructType.fromDDL(schema_ddl(SOURCE_FIELDS[table]))
    for name in sorted({name for row in rows for name in row} - set(struct.names)):
        struct.add(name, "string")
    return struct


def make_source_df(spark, table, rows) -> DataFrame:
    """Create a source DataFrame from dicts. Keys not in its schema become string columns."""
    return make_df(spark, _source_schema(table, rows), rows)


def make_sources(spark, tables) -> Sources:
    """Create ``Sources`` from lists of dicts. Omitted tables are empty."""
    return Sources(
        spark, lambda table: make_source_df(spark, table, tables.get(table, []))
    )


def read_tables(directory) -> dict[str, list[dict]]:
    """Read all Parquet source tables in a directory as lists of dicts."""
    return {
        name: pq.read_table(f"{directory}/{name}.parquet").to_pylist()
        for name in SOURCE_FIELDS
    }


def records(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dicts."""
    return df.toArrow().to_pylist()


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given column expressions (default: all) as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in records(df.selectExpr(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected, label="") -> None:
    """Assert multiset equality with a DataFrame or dicts. Floats use nine significant digits."""

    def to_multiset(rows):
        return Counter(
            tuple(
                f"{row[name]:.9g}" if isinstance(row[name], float) else row[name]
                for name in actual.columns
            )
            for row in rows
        )

    actual_counts = to_multiset(records(actual))
    expected_counts = to_multiset(
        records(expected) if isinstance(expected, DataFrame) else expected
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{label} {actual.columns}: {len(extra)} unexpected, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config within a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_tables(directory, tables, part="part-0") -> str:
    """Write lists of dicts as one Parquet part file per source table, empty if omitted."""
    for table in SOURCE_FIELDS:
        rows = tables.get(table, [])
        arrow_table = pa.Table.from_pylist(
            rows, schema=to_arrow_schema(_source_schema(table, rows))
        )
        (directory / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        temp_file = directory / f"{table}.parquet" / f".{part}"
        pq.write_table(arrow_table, temp_file)
        temp_file.rename(temp_file.with_name(f"{part}.parquet"))
    return str(directory)


def assert_books_match(books, tables) -> None:
    """Assert that the stored books match the brute-force reference output for ``tables``."""
    expected = ReferenceBookkeeper(tables).books
    for table in (*BOOK_FIELDS, "stock_shortages"):
        assert_same_rows(books[table], expected[table], table)
    for table, fields in BOOK_FIELDS.items():
        assert books[table].dtypes == [(field.name, field.type) for field in fields]


@contextmanager
def written_plans(spark, monkeypatch):
    """Capture the physical plans of DataFrames checkpointed or written in a ``with`` block."""
    df_class = type(spark.range(0))
    plan_output = io.StringIO()
    checkpoint = df_class.checkpoint
    writer = df_class.write.fget

    def with_explain(action):
        return lambda df: df.explain() or action(df)

    with monkeypatch.context() as patch, redirect_stdout(plan_output):
        patch.setattr(df_class, "checkpoint", with_explain(checkpoint))
        patch.setattr(df_class, "write", property(with_explain(writer)))
        yield plan_output
