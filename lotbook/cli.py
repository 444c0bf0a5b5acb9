"""Command line for the jobs that keep the books."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from lotbook.activities import ACTIVITIES, SALES
from lotbook.plans import books, posting
from lotbook.plans.audit import audit_books
from lotbook.plans.year_end import carry_forward_books
from lotbook.queries.registry import QUERIES, queries_with_parameter
from lotbook.rules import DEFAULT_RULES, Rules
from lotbook.runtime import session_builder, stage
from lotbook.sources.csv_export import export_books
from lotbook.sources.csv_sheets import convert_to_parquet, csv_sources
from lotbook.sources.store import TableStore
from lotbook.sources.tables import MissingColumnsError, Sources
from lotbook.streaming.books import keep_books
from lotbook.streaming.runner import read_table_stream

Job = Callable[[SparkSession, argparse.Namespace], int | None]


def _load_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    return (csv_sources if args.csv else Sources.parquet)(spark, args.sources)


def _resolve_rules(spark: SparkSession, args: argparse.Namespace) -> Rules | None:
    """Return the stored rules with the ``--opening-date`` override, or None if it is not set."""
    if args.opening_date is None:
        return None
    stored_rules = books.load_rules(TableStore.open(spark, args.books))
    return replace(stored_rules, opening_date=args.opening_date)


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set up empty books with all stock at zero."""
    new_books = books.initialize_books(
        _load_sources(spark, args), args.books, _resolve_rules(spark, args)
    )
    books.control_totals(new_books).show()


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Post all activity, setting the books up if there are none."""
    sources = _load_sources(spark, args)
    rules = _resolve_rules(spark, args)
    books.control_totals(
        posting.build_books(sources, args.books, rules, args.strict)
    ).show()


def _post(spark: SparkSession, args: argparse.Namespace) -> None:
    """Post new, late and corrected rows to existing books."""
    sources = _load_sources(spark, args)
    rules = _resolve_rules(spark, args)
    books.control_totals(
        posting.post_books(sources, args.books, rules, args.strict)
    ).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Post the activity files as they arrive."""
    streams = {
        a.table: read_table_stream(spark, args.sources, a.table) for a in ACTIVITIES
    }
    static_sources = Sources.parquet(spark, args.sources)
    rules = _resolve_rules(spark, args)
    keep_books(
        streams, static_sources, args.books, rules, args.every
    ).awaitTermination()


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the books as they stood after a date and activity."""
    current_books = books.open_books(spark, args.books)
    books.control_totals(
        books.restore_books(current_books, args.target, args.date, args.activity)
    ).show()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the nine tables as ordered CSV files, in place of an earlier export."""
    export_books(spark, books.open_books(spark, args.books), args.target)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Post what is new, then renew the exported CSV files."""
    posting.refresh_dashboard(
        _load_sources(spark, args), args.books, args.target, args.strict
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stock per lot as it stood after each of the given runs."""
    stock = books.stock_after_runs(books.open_books(spark, args.books), args.runs)
    stock.write.parquet(args.target)


def _carry_forward(spark: SparkSession, args: argparse.Namespace) -> None:
    """Open new books with the closing state of the old ones."""
    new_books = carry_forward_books(
        books.open_books(spark, args.books), args.date, args.target
    )
    books.control_totals(new_books).show()


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check that the stored tables agree with each other."""
    findings = stage(audit_books(books.open_books(spark, args.books)))
    findings.show(truncate=False)
    return 0 if findings.where("failures > 0").isEmpty() else 1


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query and write its result to a new Parquet folder."""
    source_dir = convert_to_parquet(spark, args.sources) if args.csv else args.sources
    QUERIES[args.query](spark, source_dir, **_report_options(args)).write.parquet(
        args.target
    )


def _report_options(args: argparse.Namespace) -> dict[str, object]:
    options = {"books_dir": args.books, "as_of": args.as_of}
    return {name: value for name, value in options.items() if value}


_ARGUMENTS = {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "sources": {"help": "folder of the source tables"},
    "books": {"help": "folder of the books"},
    "target": {"help": "folder for the result"},
    "date": {"type": date.fromisoformat, "help": "last day to keep"},
    "runs": {"type": int, "nargs": "+", "help": "run ids; 0 is the opening stock"},
    "--as-of": {"type": date.fromisoformat, "help": "the day to report on"},
    "--activity": {
        "choices": [activity.name for activity in ACTIVITIES],
        "default": SALES.name,
        "help": "last activity of that day to keep (default: %(default)s)",
    },
    "--books": {"help": "read the ledgers from these books instead of deriving them"},
    "--csv": {
        "action": "store_true",
        "help": "read CSV sheets instead of Parquet tables",
    },
    "--every": {"help": "keep running, at an interval such as '5 minutes'"},
    "--opening-date": {
        "type": date.fromisoformat,
        "help": f"post only later activity (default: as stored, else {DEFAULT_RULES.opening_date})",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse shortages, unreadable dates and unknown rework outputs",
    },
}
_COMMANDS: dict[str, tuple[Job, tuple[str, ...]]] = {
    "init": (_init, ("sources", "books", "--csv", "--opening-date")),
    "build": (_build, ("sources", "books", "--csv", "--opening-date", "--strict")),
    "post": (_post, ("sources", "books", "--csv", "--opening-date", "--strict")),
    "stream": (_stream, ("sources", "books", "--opening-date", "--every")),
    "restore": (_restore, ("books", "target", "date", "--activity")),
    "export": (_export, ("books", "target")),
    "refresh": (_refresh, ("sources", "books", "target", "--csv", "--strict")),
    "snapshot": (_snapshot, ("books", "target", "runs")),
    "carry-forward": (_carry_forward, ("books", "target", "date")),
    "audit": (_audit, ("books",)),
    "report": (_report, ("query", "sources", "target", "--books", "--csv", "--as-of")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parser = argparse.ArgumentParser(prog="lotbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    for option in _report_options(args) if args.job is _report else ():
        if args.query not in queries_with_parameter(option):
            parser.error(
                f"only these reports take {option}: {', '.join(queries_with_parameter(option))}"
            )

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("lotbook").setLevel(logging.INFO)
    try:
        return args.job(session_builder().getOrCreate(), args) or 0
    except (
        books.BooksNotFoundError,
        posting.PostingRefusedError,
        MissingColumnsError,
    ) as error:
        print(f"lotbook: {error}", file=sys.stderr)
        return 1
