"""Inventory ledgers and FIFO costing on Apache Spark."""

from lotbook.plans.books import (
    BooksNotFoundError,
    control_totals,
    initialize_books,
    open_books,
    restore_books,
    stock_after_runs,
)
from lotbook.plans.ledgers import Ledgers
from lotbook.plans.posting import (
    PostingRefusedError,
    build_books,
    post_books,
    refresh_dashboard,
)
from lotbook.plans.year_end import carry_forward_books
from lotbook.rules import Rules
from lotbook.runtime import session_builder
from lotbook.sources.csv_sheets import csv_sources, ingest_exports, ingested_sources
from lotbook.sources.tables import Sources

__all__ = [
    "BooksNotFoundError",
    "Ledgers",
    "PostingRefusedError",
    "Rules",
    "Sources",
    "build_books",
    "carry_forward_books",
    "control_totals",
    "csv_sources",
    "ingest_exports",
    "ingested_sources",
    "initialize_books",
    "open_books",
    "post_books",
    "refresh_dashboard",
    "restore_books",
    "session_builder",
    "stock_after_runs",
]
