"""Spark SQL expression builders.

These take and return SQL strings for use in ``selectExpr``, ``where`` and ``expr``. Each
expression is sent to the JVM in a single call instead of one per node, and runs there natively.
"""
