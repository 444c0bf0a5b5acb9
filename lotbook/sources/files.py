"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

import re
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names in ``folder`` starting with ``prefix``; empty if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if name.startswith(prefix))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` to a new file at ``path``, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(data)
    finally:
        stream.close()


def atomic_replace(spark: SparkSession, temp_path: str, path: str) -> None:
    """Atomically rename ``temp_path`` to ``path``, so readers see either the old or new content."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    fs, target = resolve_hadoop_path(spark, path)
    fs.mkdirs(target.getParent())
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    source, target = (fs.makeQualified(p) for p in (hadoop_fs.Path(temp_path), target))
    context = hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(source, target, options)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
