"""Partitioned Parquet tables committed together atomically, without rewriting unchanged partitions.

Each write goes to new directories, ``<table>/written=<version>/part=<partition>``. The manifest of
a ``Version`` lists the directories that make up each partition. Appending adds a directory to a
partition; replacing any of its rows rewrites that partition (copy-on-write).
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from lotbook.runtime import run_in_parallel, releasing_shuffles
from lotbook.sources.files import list_names
from lotbook.sources.versions import Version

PARTITION = "part"

# A partition that would exceed this many directories is compacted into one.
MAX_FOLDERS = 16

# Partition expression for append-only logs that are always read in full.
WRITE_DATE_PARTITION = "string(current_date())"

_ALL, _NONE = "true", "false"


def month_partition_expr(day: str) -> str:
    """Return SQL for a date's partition value: its year and month, or 'none' if null."""
    return f"coalesce(left(string({day}), 7), 'none')"


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` with a null-safe join on all columns of ``keys``."""
    join_condition = " AND ".join(f"{name} <=> _key_{name}" for name in keys.columns)
    return rows.join(
        keys.toDF(*(f"_key_{name}" for name in keys.columns)), expr(join_condition), how
    )


@dataclass(frozen=True)
class Change:
    """New ``rows`` that replace a table's existing rows matching the SQL predicate ``replaces``.

    The predicate may reference ``PARTITION`` to enable partition pruning. If ``keys`` is set, a
    row must also match a key to be replaced. ``partition_by`` is SQL for a row's partition value
    (letters, digits and hyphens only); it applies when a table is created or overwritten.
    Rows are shuffled by partition unless ``is_spread`` is set, in which case each task writes one
    file per partition. This suits tables with a few large partitions.
    """

    rows: DataFrame
    replaces: str = _ALL
    keys: DataFrame | None = None
    partition_by: str | None = None
    is_spread: bool = False

    @classmethod
    def append(cls, rows: DataFrame, partition_by: str | None = None) -> "Change":
        """Create a change that appends ``rows`` to the table."""
        return cls(rows, _NONE, partition_by=partition_by)

    @classmethod
    def overwrite(cls, rows: DataFrame, partition_by: str | None = None) -> "Change":
        """Create a change that overwrites the table with ``rows``."""
        return cls(rows, partition_by=partition_by)

    @property
    def is_overwrite(self) -> bool:
        """Whether this change replaces the entire table."""
        return self.replaces == _ALL and self.keys is None

    def replaced(self, existing_df: DataFrame) -> DataFrame:
        """Return the existing rows that this change replaces."""
        matched_df = existing_df.where(self.replaces)
        return (
            matched_df if self.keys is None else filter_by_keys(matched_df, self.keys)
        )

    def remaining(self, existing_df: DataFrame) -> DataFrame:
        """Return the existing rows that this change retains."""
        unmatched_df = existing_df.where(f"({self.replaces}) IS NOT TRUE")
        if self.keys is None:
            return unmatched_df
        return unmatched_df.union(
            filter_by_keys(existing_df.where(self.replaces), self.keys, "left_anti")
        )


@dataclass(frozen=True)
class TableStore:
    """A snapshot of the tables in a directory at one version. Publishing returns a new store."""

    version: Version
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TableStore":
        """Open the latest published version under ``path``, or an empty store if there is none."""
        return cls(Version.latest(spark, path))

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata committed with the tables, such as the last load applied."""
        return self.version.manifest.get("notes", {})

    @property
    def _tables(self) -> dict[str, Any]:
        return self.version.manifest.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __getitem__(self, table: str) -> DataFrame:
        return self._scan(table).drop(PARTITION)

    def where(self, table: str, condition: str) -> DataFrame:
        """Filter ``table`` by a SQL condition, which may reference ``PARTITION``."""
        return self._scan(table).where(condition).drop(PARTITION)

    def partitions(self, table: str) -> list[str]:
        """Return the sorted non-empty partitions of ``table``."""
        return sorted(self._tables[table]["folders"])

    def partitions_with(self, table: str, keys: DataFrame) -> list[str]:
        """Return the sorted partitions of ``table`` that contain any of the ``keys``."""
        matched_partitions = (
            filter_by_keys(self._scan(table), keys)
            .select(PARTITION)
            .distinct()
            .collect()
        )
        return sorted(partition for (partition,) in matched_partitions)

    def preview(self, table: str, change: Change) -> DataFrame:
        """Return ``table`` with ``change`` applied, without writing anything."""
        if table not in self or change.is_overwrite:
            return change.rows
        return (
            change.remaining(self._scan(table)).drop(PARTITION).unionByName(change.rows)
        )

    def draft(
        self, changes: Mapping[str, Change | Callable[[], Change]]
    ) -> "TableStore":
        """Write ``changes`` and return an uncommitted store that other readers cannot yet see.

        A change passed as a callable is evaluated concurrently with the other writes.
        """
        spark = self.version.spark
        folder = self.version.unused_folder()

        def write_table(table: str) -> dict[str, Any]:
            change = changes[table]
            return self._write(folder, table, change() if callable(change) else change)

        with releasing_shuffles(spark):
            entries = run_in_parallel(
                spark, *(partial(write_table, table) for table in changes)
            )
        tables = self._tables | dict(zip(changes, entries))
        return TableStore(
            replace(self.version, manifest={"tables": tables, "notes": self.notes})
        )

    def commit(self, **notes: Any) -> "TableStore":
        """Commit all drafted changes together with the updated ``notes``."""
        manifest = {"tables": self._tables, "notes": self.notes | notes}
        return TableStore(self.version.publish_next(manifest), self._opened)

    def publish(self, changes: Mapping[str, Change], **notes: Any) -> "TableStore":
        """Write ``changes`` and commit them atomically across all their tables."""
        return self.draft(changes).commit(**notes)

    def _scan(self, table: str) -> DataFrame:
        """Return all rows of ``table``, including the ``PARTITION`` column."""
        if table not in self._opened:
            spark = self.version.spark
            entry = self._tables[table]
            schema = StructType.fromJson(entry["schema"]).add(PARTITION, "string")
            base_path = f"{self.version.path}/{table}"
            paths = [
                f"{base_path}/written={folder}/{PARTITION}={partition}"
                for partition, folders in entry["folders"].items()
                for folder in folders
            ]
            self._opened[table] = (
                spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
                .drop("written")
                if paths
                else spark.createDataFrame([], schema).limit(0)
            )
        return self._opened[table]

    def _to_rewrite(self, table: str, change: Change) -> Collection[str]:
        """Return the partitions that contain replaced rows or need compaction."""
        folders = self._tables[table]["folders"]
        to_compact = {
            partition for partition in folders if len(folders[partition]) >= MAX_FOLDERS
        }
        if change.replaces == _NONE:
            return to_compact
        affected_partitions = (
            change.replaced(self._scan(table)).select(PARTITION).distinct().collect()
        )
        return to_compact | {partition for (partition,) in affected_partitions}

    def _write(self, folder: str, table: str, change: Change) -> dict[str, Any]:
        rows, partition_by, folders, to_rewrite = (
            change.rows,
            change.partition_by,
            {},
            (),
        )
        if table in self and not change.is_overwrite:
            entry = self._tables[table]
            expected_schema = StructType.fromJson(entry["schema"]).simpleString()
            if rows.schema.simpleString() != expected_schema:
                raise ValueError(f"rows added to {table} must be {expected_schema}")
            partition_by, to_rewrite = entry["partition_by"], self._to_rewrite(
                table, change
            )
            folders = {
                key: dirs
                for key, dirs in entry["folders"].items()
                if key not in to_rewrite
            }

        output_df = rows.withColumn(PARTITION, expr(partition_by or "'all'"))
        if to_rewrite:
            affected_df = self._scan(table).where(
                col(PARTITION).isin(sorted(to_rewrite))
            )
            output_df = output_df.union(change.remaining(affected_df))
        if to_rewrite or not (
            change.is_spread or partition_by in (None, WRITE_DATE_PARTITION)
        ):
            # Rebalance to write each small partition as one file and split large ones across tasks.
            output_df = output_df.hint("rebalance", PARTITION)
        path = f"{self.version.path}/{table}/written={folder}"
        output_df.write.parquet(path, partitionBy=PARTITION, compression="zstd")
        for name in list_names(self.version.spark, path, f"{PARTITION}="):
            partition = name.partition("=")[2]
            folders[partition] = [*folders.get(partition, []), folder]
        return {
            "schema": rows.schema.jsonValue(),
            "partition_by": partition_by,
            "folders": folders,
        }
