"""Source tables of one business, loaded lazily and conformed to their declared schemas."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from lotbook.activities import ACTIVITIES, STOCK_COUNT, Activity, Step
from lotbook.functions.sql import identifier, literal
from lotbook.runtime import persistent_stages
from lotbook.sources.schemas import NO_CELL, SOURCE_FIELDS, WIDE_SHEETS, column_names


class MissingColumnsError(ValueError):
    """Raised when a source table is missing columns required for posting."""

    def __init__(self, table: str, columns: list[str]):
        super().__init__(f"{table} lacks the required columns: {', '.join(columns)}")


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``, keeping any extra columns at the end."""
    fields = SOURCE_FIELDS[table]
    input_cols = df.columns
    missing_cols = [
        field.name
        for field in fields
        if field.name not in input_cols and not field.optional
    ]
    if missing_cols:
        raise MissingColumnsError(table, missing_cols)
    cast_exprs = [
        f"CAST({field.name if field.name in input_cols else 'NULL'} AS {field.type}) AS {field.name}"
        for field in fields
    ]
    extra_cols = [
        identifier(name) for name in input_cols if name not in column_names(fields)
    ]
    return df.selectExpr(*cast_exprs, *extra_cols)


def read_files(spark: SparkSession, table: str, *paths: str) -> DataFrame:
    """Read Parquet files of ``table``, merging schemas for wide sheets, whose item columns vary.

    In a stock count, an empty cell means a count of 0, while a missing column means the item was
    not counted. Missing item columns are therefore read as ``NO_CELL`` instead of null.
    """
    df = spark.read.parquet(*paths, mergeSchema=table in WIDE_SHEETS)
    if table != STOCK_COUNT.table:
        return df
    schema = df.schema
    declared_cols = column_names(SOURCE_FIELDS[table])
    for field in schema:
        if field.name not in declared_cols and field.dataType == StringType():
            field.metadata = {"EXISTS_DEFAULT": literal(NO_CELL)}
    return spark.read.schema(schema).parquet(*paths)


def read_parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, which may be a file or a directory."""
    return read_files(spark, table, f"{folder}/{table}.parquet")


class Sources:
    """Source tables by name, each loaded lazily on first access.

    Attributes:
        rejects: For CSV sources, the records that could not be loaded, with columns
            ``file_id``, ``sheet``, ``record_no``, ``outcome`` and ``text``.
        known_step_totals: Step fingerprints, if available without a full scan.
    """

    rejects: DataFrame | None = None
    known_step_totals: DataFrame | None = None

    def __init__(self, spark: SparkSession, load: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = load
        self._opened: dict[str, DataFrame] = {}
        self._locks = {table: threading.Lock() for table in SOURCE_FIELDS}

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> "Sources":
        """Create sources from ``<folder>/<table>.parquet`` files or directories."""
        return ParquetSources(spark, folder)

    @classmethod
    def frames(cls, spark: SparkSession, **tables: DataFrame) -> "Sources":
        """Create sources from existing DataFrames, such as catalog tables."""
        return cls(spark, tables.__getitem__)

    def open(self, table: str) -> None:
        """Load ``table`` and validate its columns, unless it is already loaded."""
        with self._locks[table], persistent_stages():
            if table not in self._opened:
                self._opened[table] = conform_to_schema(table, self._load(table))

    def __getitem__(self, table: str) -> DataFrame:
        self.open(table)
        return self._opened[table]

    def map_activity(
        self, transform: Callable[[Activity, DataFrame], DataFrame]
    ) -> "Sources":
        """Return new sources with ``transform`` applied to the activity sheets only."""
        activity_by_table = {activity.table: activity for activity in ACTIVITIES}

        def load(table: str) -> DataFrame:
            return (
                transform(activity_by_table[table], self[table])
                if table in activity_by_table
                else self[table]
            )

        transformed = Sources(self.spark, load)
        transformed.rejects = self.rejects
        return transformed

    def where_activity(self, condition: Callable[[Activity], str]) -> "Sources":
        """Return new sources with each activity sheet filtered by its SQL condition."""
        return self.map_activity(lambda activity, df: df.where(condition(activity)))

    def since(self, step: Step) -> "Sources":
        """Return new sources that exclude activity before ``step``."""
        return self.where_activity(
            lambda activity: f"{activity.raw_step} >= {step.number}"
        )


class ParquetSources(Sources):
    """Source tables read directly from the Parquet files in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, lambda table: read_parquet(spark, folder, table))
        self.folder = folder
