"""Helpers for resolving output directories and publishing query results."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.runtime import scratch_folder
from lotbook.sources.store import Change, TableStore


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a new directory in the cluster's shared scratch space."""
    return out_dir or scratch_folder(spark, "output")


def publish_and_read(out_dir: str | None, **tables: DataFrame) -> DataFrame:
    """Overwrite ``tables`` in a single commit, and read the first one back."""
    first_table, first_df = next(iter(tables.items()))
    store = TableStore.open(
        first_df.sparkSession, resolve_output_dir(first_df.sparkSession, out_dir)
    )
    return store.publish({table: Change.overwrite(df) for table, df in tables.items()})[
        first_table
    ]
