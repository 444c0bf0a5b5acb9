"""Run vectorized Python over documents, one shard (a small Arrow batch) at a time."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHARD_BYTES = 2 << 20

# glibc mallopt parameters, and the thresholds below which the allocator retains freed memory.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3
_ALLOCATOR_LIMITS = {_M_TRIM_THRESHOLD: 256 << 20, _M_MMAP_THRESHOLD: 32 << 20}


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any ``extra_cols`` from ``docs``."""
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def limit_shard_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SHARD_BYTES``, unless the session already configures a limit.

    Vectorized code needs tens of bytes per byte of text, so this limit bounds Python worker memory.
    A text that exceeds the limit is never split, and results do not depend on the batch size.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, SHARD_BYTES)


def _reuse_freed_memory() -> None:
    """Configure glibc to retain freed memory for reuse by the next shard.

    By default, each large array is returned to the OS and must be faulted in again page by page.
    """
    if platform.libc_ver()[0] == "glibc":
        for option, limit in _ALLOCATOR_LIMITS.items():
            ctypes.CDLL(None).mallopt(option, limit)


@contextmanager
def _task_memory() -> Iterator[None]:
    """Reuse freed memory during a task and release it afterwards, as the worker may stay idle."""
    _reuse_freed_memory()
    yield
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's shards and build a DataFrame from the yielded columns."""
    limit_shard_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _task_memory():
            for columns in func(batch for batch in batches if batch.num_rows):
                yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_shards(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard and build a DataFrame from the returned columns."""
    return map_partitions(df, lambda shards: map(func, shards), schema)


def filter_by_text(
    docs: DataFrame,
    predicate: Callable[[Iterator[pa.Array]], Iterable[pa.BooleanArray]],
) -> DataFrame:
    """Filter ``docs`` by applying ``predicate`` to each shard's texts, without a shuffle."""
    limit_shard_bytes(docs.sparkSession)

    @arrow_udf("boolean")
    def is_accepted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _task_memory():
            yield from predicate(texts)

    return docs.where(is_accepted(sanitize_text()))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_shards``, with one shard per key. The caller must keep every group small."""
    limit_shard_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        _reuse_freed_memory()
        shard = pa.concat_batches(group.to_batches())
        return pa.Table.from_pydict(dict(func(shard)), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)
