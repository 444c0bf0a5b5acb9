"""Built-in jobs and reports. Each takes a SparkSession and a directory of Parquet tables.

Queries that write output also accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Reports on costed stock also accept ``books_dir`` to read the ledgers
posted there instead of recomputing them.

The ``sql`` directory contains DuckDB reference implementations of many queries; the tests compare
their results with Spark's.
"""
