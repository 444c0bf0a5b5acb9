"""Partition layout of the stored tables, and predicates for selecting rows by step.

Append-only ledgers are partitioned by month. Mutable tables also separate open rows, such as lots
with remaining stock, from closed rows. A posting rewrites the affected open partitions and appends
to the closed ones, so write volume does not grow with history.
"""

from pyspark.sql import DataFrame

from lotbook.activities import (
    ACTIVITIES,
    STOCK_COUNT,
    PURCHASE,
    REWORK,
    SALES,
    Step,
    step_date,
)
from lotbook.functions.sql import literal
from lotbook.operators.stock import IS_OPEN_ROW
from lotbook.sources.store import PARTITION, Change, month_partition_expr

_NAMES = ", ".join(literal(activity.name) for activity in ACTIVITIES)
_ROW_PRIORITY = f"array_position(array({_NAMES}), activity) - 1"

# The date column and activity priority that determine a row's step, per table.
_STEP_OF_LEDGER_ROW = {
    "production_ledger": ("move_date", _ROW_PRIORITY),
    "rework_ledger": ("rework_date", REWORK.priority),
    "event_ledger": ("sales_date", SALES.priority),
    "event_sales_ledger": ("sales_date", SALES.priority),
    "stock_shortages": ("short_date", _ROW_PRIORITY),
    "count_lines": ("count_date", STOCK_COUNT.priority),
}
_STEP_OF_ROW = _STEP_OF_LEDGER_ROW | {
    "purchase_ledger": ("purchase_date", PURCHASE.priority)
}

# Later steps never change the rows of these tables.
APPEND_ONLY_TABLES = tuple(_STEP_OF_LEDGER_ROW)

# Id assignment already sorts these tables by date, so writing them needs no shuffle.
DATE_SORTED_TABLES = ("event_sales_ledger",)

# Relies on the sort order of the partition prefixes: closed < emptied < open.
IN_OPEN_PARTITIONS = f"{PARTITION} >= 'open'"

# Partitions that a posting may modify when a teardown refills depleted lots.
IN_REFILLABLE_PARTITIONS = {
    "purchase_ledger": "true",
    "production_lots": IN_OPEN_PARTITIONS,
    "current_inventory": f"{PARTITION} >= 'emptied'",
}

_RUNS_PER_MONTH = 30 * len(ACTIVITIES)


def run_partition_expr(run_id_expr: str) -> str:
    """Return a SQL expression that groups run ids into partitions of about one month."""
    return f"lpad(string({run_id_expr} DIV {_RUNS_PER_MONTH}), 6, '0')"


def status_partition_expr(
    is_open: str, partition_expr: str, is_emptied: str = "false"
) -> str:
    """Return a SQL expression that prefixes the partition value with the row's status.

    Rows matching ``is_open`` get their own partitions. A teardown can refill a depleted lot, so
    ``is_emptied`` optionally separates those rows from permanently closed ones.
    """
    return f"IF({is_open}, 'open-', IF({is_emptied}, 'emptied-', 'closed-')) || {partition_expr}"


PARTITIONS = {
    table: month_partition_expr(date_col)
    for table, (date_col, _) in _STEP_OF_LEDGER_ROW.items()
} | {
    "quarantine": month_partition_expr(step_date()),
    "purchase_ledger": status_partition_expr(
        "status = 'Active'", month_partition_expr("purchase_date")
    ),
    "production_lots": status_partition_expr(
        "status = 'Active'", month_partition_expr("made_date")
    ),
    "current_inventory": status_partition_expr(
        IS_OPEN_ROW, month_partition_expr("stock_date"), "purchase_id IS NOT NULL"
    ),
    "inventory_history": status_partition_expr(
        f"next_run_id IS NULL AND {IS_OPEN_ROW}",
        run_partition_expr("coalesce(next_run_id, run_id)"),
        "next_run_id IS NULL AND purchase_id IS NOT NULL",
    ),
}


def overwrite_change(table: str, df: DataFrame) -> Change:
    """Build the change that overwrites all of ``table`` with ``df``."""
    return Change(
        df, partition_by=PARTITIONS.get(table), is_spread=table in DATE_SORTED_TABLES
    )


def month_partition_name(step: Step) -> str:
    """Return the name of the monthly partition that contains ``step``."""
    return step.day.isoformat()[:7]


def posted_before(table: str, step: Step) -> str:
    """Return a SQL predicate for the rows of a dated table that precede ``step``."""
    date_col, priority = _STEP_OF_ROW[table]
    cutoff_date = literal(step.day)
    return f"({date_col} <= {cutoff_date} AND ({date_col} < {cutoff_date} OR {priority} < {step.priority}))"


def posted_from(table: str, step: Step) -> str:
    """Return a SQL predicate for append-only rows from ``step`` on, pruning earlier partitions."""
    return f"{PARTITION} >= '{month_partition_name(step)}' AND NOT {posted_before(table, step)}"


def active_partitions_filter(run_id: int) -> str:
    """Return a history partition filter covering all nonzero balances as of ``run_id`` or later."""
    return f"{PARTITION} >= 'closed-' || {run_partition_expr(f'{run_id:d}')}"
