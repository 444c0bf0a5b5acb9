"""Initialize stored books, compute their control totals, and read them as of an earlier step.

The books are the nine ``BOOK_FIELDS`` tables in one ``TableStore``. Posting also stores shortages,
stock counts, quarantined rows and posted steps, and saves the rules in the store's notes. Every
ledger row identifies its step, so any earlier state can be derived from the latest one without
storing snapshots.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotbook.activities import Step, get_activity_by_name
from lotbook.functions.amounts import to_amount, total_amount, total_value
from lotbook.functions.sql import exprs, literal
from lotbook.operators import purchase_lots, stock
from lotbook.operators.skew import Dimension, without_broadcast
from lotbook.plans import layout
from lotbook.plans.ledgers import Ledgers
from lotbook.rules import DEFAULT_RULES, Rules
from lotbook.runtime import run_in_parallel, once
from lotbook.sources.schemas import BOOK_FIELDS, column_names, schema_ddl
from lotbook.sources.store import PARTITION, TableStore
from lotbook.sources.tables import Sources

POSTED_TABLES = (
    *BOOK_FIELDS,
    "stock_shortages",
    "count_lines",
    "quarantine",
    "posted_steps",
)


class BooksNotFoundError(FileNotFoundError):
    """Raised when no books exist at the expected path."""


def open_books(spark: SparkSession, path: str) -> TableStore:
    """Open the latest complete version of the books at ``path``."""
    books = TableStore.open(spark, path)
    if any(table not in books for table in BOOK_FIELDS):
        raise BooksNotFoundError(
            f"no books are set up under {path}; initialize or build them"
        )
    return books


def require_posted(books: TableStore) -> TableStore:
    """Return ``books``, or raise ``BooksNotFoundError`` if nothing has been posted yet."""
    if "posted_steps" not in books:
        raise BooksNotFoundError(
            f"nothing has been posted under {books.version.path} yet"
        )
    return books


def load_rules(books: TableStore) -> Rules:
    """Load the rules stored with ``books``, falling back to the defaults if there are none."""
    return (
        Rules.from_notes(books.notes["rules"])
        if "rules" in books.notes
        else DEFAULT_RULES
    )


def initialize_books(
    sources: Sources, path: str, rules: Rules | None = None
) -> TableStore:
    """Create any missing tables: empty ledgers, the item master, and zero stock balances."""
    spark = sources.spark
    books = TableStore.open(spark, path)
    missing_tables = [table for table in BOOK_FIELDS if table not in books]
    if not missing_tables:
        return books
    rules = rules or load_rules(books)
    items = Ledgers(sources, rules).items
    opening = stock.opening_stock(items.rows, rules)
    tables = {
        table: spark.createDataFrame([], schema_ddl(fields)).limit(0)
        for table, fields in BOOK_FIELDS.items()
    }
    tables["item_dimension"] = items.rows
    tables["inventory_history"] = opening
    tables["current_inventory"] = stock.current_inventory(opening, items)
    changes = {
        table: layout.overwrite_change(table, tables[table]) for table in missing_tables
    }
    return books.publish(changes, rules=rules.as_notes())


def control_totals(books: TableStore | Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, total quantity and total value of each of the nine tables."""

    def compute_totals(table: str) -> DataFrame:
        columns = column_names(BOOK_FIELDS[table])
        return books[table].selectExpr(
            f"{literal(table)} AS table_name",
            "count(*) AS row_count",
            f"{total_amount('qty' if 'qty' in columns else '0')} AS qty_total",
            f"{total_value('qty * cost' if 'cost' in columns else '0')} AS value_total",
        )

    spark = books["item_dimension"].sparkSession
    table_totals = run_in_parallel(
        spark, *(partial(compute_totals, table) for table in BOOK_FIELDS)
    )
    return reduce(DataFrame.union, table_totals)


def production_totals(books: TableStore) -> DataFrame:
    """Compute control totals for the stored production ledger by date and movement type."""
    aggregates = exprs(
        "count(*) AS row_count",
        f"{total_amount()} AS qty",
        f"{total_value()} AS value",
        "max(batch_id) AS last_batch_id",
    )
    return books["production_ledger"].groupBy("move_date", "move_type").agg(*aggregates)


def restated_items(before: TableStore, after: TableStore) -> DataFrame:
    """Return items per costed table whose row count, quantity or value differs between books."""
    tables = (
        "production_ledger",
        "production_lots",
        "event_sales_ledger",
        "current_inventory",
    )
    labeled_dfs = (
        books[table].selectExpr(
            f"'{table}' table_name", f"'{version}' age", "item", "qty", "cost"
        )
        for version, books in (("old", before), ("new", after))
        for table in tables
    )
    measures = {
        "rows": "count_if(age = '{age}')",
        "qty": total_amount("IF(age = '{age}', qty, NULL)"),
        "value": total_value("IF(age = '{age}', qty, NULL) * cost"),
    }
    aggregates = [
        f"{measure.format(age=version)} AS {version}_{name}"
        for name, measure in measures.items()
        for version in ("old", "new")
    ]
    rows = reduce(DataFrame.union, labeled_dfs).withColumn(
        "qty", expr(to_amount("qty"))
    )
    has_changed = " OR ".join(f"old_{name} != new_{name}" for name in measures)
    return (
        rows.groupBy("table_name", "item").agg(*exprs(*aggregates)).where(has_changed)
    )


def stock_after_runs(books: TableStore, run_ids: Iterable[int]) -> DataFrame:
    """Return stock per lot after each of ``run_ids`` (0 is the opening), using only the history."""
    return stock.snapshots_after(books["inventory_history"], run_ids)


class BooksBeforeCutoff:
    """A point-in-time view of posted books just before ``cutoff``, indexed by table name.

    Lot balances and statuses are rolled back by reversing the movements at or after ``cutoff``,
    so earlier ledger rows do not need to be scanned.
    """

    def __init__(self, books: TableStore, cutoff: Step):
        self.books = books
        self.cut = cutoff
        retained_count, posted_count = (
            books["posted_steps"]
            .selectExpr(f"count_if(step < {cutoff.number})", "count(*)")
            .first()
        )
        self.last_run_id: int = retained_count
        self.is_rewound: bool = retained_count < posted_count

    def __getitem__(self, table: str) -> DataFrame:
        return self.rows(table, "true")

    def rows(self, table: str, partition_filter: str) -> DataFrame:
        """Read the partitions matching the SQL ``partition_filter``, rolled back to the cutoff."""
        stored = self.books.where(table, partition_filter)
        if not self.is_rewound or table == "item_dimension":
            return stored
        match table:
            case "purchase_ledger":
                lots = stored.where(layout.posted_before(table, self.cut))
                return purchase_lots.apply_lot_changes(
                    lots, self._reversals("purchase_id IS NOT NULL")
                )
            case "production_lots":
                return self._restocked(stored)
            case "inventory_history":
                next_run_id = expr(
                    f"IF(next_run_id <= {self.last_run_id}, next_run_id, NULL)"
                )
                history = stored.where(f"run_id <= {self.last_run_id}")
                return history.withColumn("next_run_id", next_run_id)
            case "current_inventory":
                balances = stock.latest_balances(self["inventory_history"])
                return stock.current_inventory(balances, self.items)
            case "quarantine" | "posted_steps":
                return stored.where(f"step IS NULL OR step < {self.cut.number}")
        return stored.where(layout.posted_before(table, self.cut))

    @property
    def open_partitions(self) -> str:
        """SQL predicate for the partitions containing lots and batches active at the cutoff."""
        return "true" if self.is_rewound else layout.IN_OPEN_PARTITIONS

    @once
    def items(self) -> Dimension:
        """The item master that the books were posted with."""
        return Dimension(self.books["item_dimension"], "item")

    def last_id(self, table: str, column: str) -> int:
        """Return the maximum id in ``column`` before the cutoff.

        Ids increase over time, so only the last two monthly partitions up to the cutoff are read.
        """
        months = [
            m
            for m in self.books.partitions(table)
            if m <= layout.month_partition_name(self.cut)
        ]
        recent_rows = self.rows(
            table, f"{PARTITION} >= '{min(months[-2:], default='')}'"
        )
        max_id = recent_rows.selectExpr(f"max({column})").first()[0] or 0
        return max(max_id, self.books.notes.get("carried_ids", {}).get(column, 0))

    def undone_lots(self) -> DataFrame:
        """Return the ``purchase_id`` of lots purchased or moved at or after the cutoff."""
        since_cutoff = f"NOT {layout.posted_before('purchase_ledger', self.cut)}"
        purchase_ids = self._undone("purchase_ledger", since_cutoff).select(
            "purchase_id"
        )
        return purchase_ids.union(
            self._reversals("purchase_id IS NOT NULL").select("purchase_id")
        )

    def undone_batches(self) -> DataFrame:
        """Return the ``batch_id`` of batches produced or consumed at or after the cutoff."""
        return self._reversals("purchase_id IS NULL").select("batch_id")

    def undone_stock(self) -> DataFrame:
        """Return the keys of stock rows that changed at or after the cutoff."""
        since_cutoff = f"{layout.active_partitions_filter(self.last_run_id)} AND run_id > {self.last_run_id}"
        return self._undone("inventory_history", since_cutoff).select(*stock.STOCK_KEY)

    def _undone(self, table: str, condition: str) -> DataFrame:
        return self.books.where(table, condition if self.is_rewound else "false")

    def _reversals(self, condition: str) -> DataFrame:
        """Return reversing entries for movements matching ``condition`` at or after the cutoff."""
        production, sales = (
            self._undone(
                table, f"{layout.posted_from(table, self.cut)} AND {condition}"
            )
            for table in ("production_ledger", "event_sales_ledger")
        )
        lot_keys = ("purchase_id", "batch_id")
        return production.selectExpr(*lot_keys, "-qty AS qty", "move_type").union(
            sales.selectExpr(*lot_keys, "qty", "'Sale'")
        )

    def _restocked(self, batches: DataFrame) -> DataFrame:
        """Drop batches produced at or after the cutoff and reactivate those consumed since."""
        affected_batches = (
            self._reversals("purchase_id IS NULL")
            .groupBy("batch_id")
            .agg(expr("bool_or(move_type = 'Production') AS is_unmade"))
        )
        return (
            batches.join(without_broadcast(affected_batches), "batch_id", "left")
            .where("is_unmade IS NOT TRUE")
            .selectExpr(
                "* EXCEPT (status, is_unmade)",
                "IF(is_unmade IS NULL, status, 'Active') AS status",
            )
        )


def restore_books(
    books: TableStore, target_path: str, as_of: date, activity: str
) -> TableStore:
    """Publish to ``target_path`` the state of the books after ``activity`` on the ``as_of`` date.

    Only the stored books are read, and they are not modified. The restored books accept
    further postings as usual.
    """
    cutoff = Step(as_of, get_activity_by_name(activity).priority).following()
    snapshot = BooksBeforeCutoff(books, cutoff) if "posted_steps" in books else books
    stored_tables = (table for table in POSTED_TABLES if table in books)
    changes = {
        table: layout.overwrite_change(table, snapshot[table])
        for table in stored_tables
    }
    return TableStore.open(books.version.spark, target_path).publish(
        changes, **books.notes
    )
