"""Current and historical stock per lot, derived from signed movements and stock counts.

A stock row is keyed by an item and a purchase lot, a batch, or neither. Stock counts never change
a lot: the difference between counted and book quantity is recorded on the item's row with null ids.
"""

from collections.abc import Iterable
from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lotbook.activities import (
    STOCK_COUNT,
    PURCHASE,
    SALES,
    is_activity_step,
    step_activity,
    step_date,
)
from lotbook.functions.amounts import to_amount, total_amount
from lotbook.functions.sql import exprs, literal
from lotbook.operators.catalogue import ITEM_ATTRIBUTES
from lotbook.operators.skew import Dimension, is_sample_balanced
from lotbook.operators.steps import with_run_id
from lotbook.rules import DEFAULT_RULES, Rules
from lotbook.runtime import stage

STOCK_KEY = ("item", "purchase_id", "batch_id")
IS_LISTED_LOT = "CASE stock_kind WHEN 'purchased' THEN purchase_id WHEN 'made' THEN batch_id END IS NOT NULL"
IS_OPEN_ROW = "(qty != 0 OR coalesce(purchase_id, batch_id) IS NULL)"
LOT_COUNT = "count(DISTINCT purchase_id IS NULL, coalesce(purchase_id, batch_id))"

# Encode (step, entry time) as a single numeric sort key, with null times first.
# Spark uses hash aggregation for the max of a number, but would sort all rows for a struct.
_BEFORE_ALL_TIMES = "TIMESTAMP_NTZ'0000-01-01 00:00:00'"
_MAX_SECONDS = 10_001 * 366 * 86_400
_SECONDS = f"bigint(CAST(entered_at - {_BEFORE_ALL_TIMES} AS INTERVAL SECOND))"
_STEP_TIME_SORT_KEY = f"step * {_MAX_SECONDS} + coalesce({_SECONDS}, 0)"

_STOCK_ACTIVITY = (
    f"IF({is_activity_step(STOCK_COUNT)}, 'Hand Count', {step_activity()})"
)
_NET_CHANGE = (
    f"{total_amount()} AS qty",
    "max(cost) AS cost",
    "max(entered_at) AS entered_at",
)

_MAX_COUNTS_SEARCHED = 32


def purchase_movements(purchases: DataFrame) -> DataFrame:
    """Convert purchases to movements. A lot counts as stock regardless of its source status."""
    return purchases.where("item IS NOT NULL").selectExpr(
        f"{PURCHASE.step()} AS step",
        "entered_at",
        "item",
        "purchase_id",
        "bigint(NULL) AS batch_id",
        f"{to_amount('coalesce(qty, 0)')} AS qty",
        "cost",
    )


def stock_entries(purchases: DataFrame, movements: DataFrame) -> DataFrame:
    """Return all signed stock changes, each carrying only the id of the affected lot."""
    return movements.selectExpr(
        "step",
        "entered_at",
        "item",
        "purchase_id",
        "IF(purchase_id IS NULL, batch_id, NULL) AS batch_id",
        "qty",
        "cost",
    ).unionByName(purchase_movements(purchases))


def activity_log(
    count_lines: DataFrame, purchases: DataFrame, movements: DataFrame, steps: DataFrame
) -> DataFrame:
    """Union stock counts, purchases, and production and sales ledger rows into a common schema."""
    counts = count_lines.selectExpr(
        f"{STOCK_COUNT.step()} AS step", "entered_at", "item", "qty"
    )
    ledger_rows = movements.selectExpr(
        "step",
        "entered_at",
        *STOCK_KEY,
        "IF(move_type = 'Sale', -qty, qty) AS qty",
        f"IF(move_type = 'Sale', cost, {to_amount('coalesce(cost, 0)')}) AS cost",
    )
    log = ledger_rows.unionByName(purchase_movements(purchases))
    return with_run_id(
        log.unionByName(counts, allowMissingColumns=True), steps
    ).selectExpr(
        "run_id",
        "entered_at",
        f"{step_date()} AS step_date",
        f"{step_activity()} AS activity",
        "item",
        "qty",
        "purchase_id",
        "batch_id",
        "cost",
    )


def stock_movements(entries: DataFrame, steps: DataFrame) -> DataFrame:
    """Aggregate entries into the net change per lot and step."""
    net_changes = entries.groupBy("step", *STOCK_KEY).agg(*exprs(*_NET_CHANGE))
    return with_run_id(net_changes, steps).selectExpr(
        "run_id",
        *STOCK_KEY,
        f"{step_date()} AS step_date",
        f"{step_activity()} AS activity",
        "entered_at",
        "qty",
        "cost",
    )


def count_adjustments(count_lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Reconcile the last count per item and day against the start-of-day book quantity.

    ``adjustment`` is counted minus book, and ``variance`` is its change since the previous count.
    Entries are pre-aggregated by their item's next count date, so the window has one row per
    count. For items with too many counts to search, entries are assigned to the next day instead.
    """
    lines = stage(
        count_lines.select("item", "count_date", "row_no", "entered_at", "qty")
    )
    counts = lines.groupBy("item").agg(
        expr(f"collect_set({STOCK_COUNT.step()}) AS counts")
    )
    searchable_counts = (
        f"IF(size(counts) <= {_MAX_COUNTS_SEARCHED}, counts, NULL) AS counts"
    )
    next_count_date = step_date("array_min(filter(counts, counted -> counted > step))")
    effective_date = (
        f"IF(counts IS NULL, date_add({step_date()}, 1), {next_count_date})"
    )
    movements = (
        Dimension(counts.selectExpr("item", searchable_counts), "item")
        .attach(entries.select("item", "step", "qty"), "counts", "true AS is_counted")
        .where("is_counted AND (step < array_max(counts)) IS NOT FALSE")
        .selectExpr("item", f"{effective_date} AS count_date", "qty AS moved")
    )
    daily_totals = (
        lines.unionByName(movements, allowMissingColumns=True)
        .groupBy("item", "count_date")
        .agg(
            *exprs(
                "sum(moved) AS moved",
                "max_by(qty, row_no) AS counted",
                "max_by(entered_at, row_no) AS entered_at",
            )
        )
    )
    cumulative_window = (
        "(PARTITION BY item ORDER BY count_date ROWS UNBOUNDED PRECEDING)"
    )
    book_qty = to_amount(f"coalesce(sum(moved) OVER {cumulative_window}, 0)")
    variance = "adjustment - lag(adjustment, 1, 0) OVER (PARTITION BY item ORDER BY count_date)"
    return (
        daily_totals.selectExpr(
            "item", "count_date", "entered_at", "counted", f"{book_qty} AS book"
        )
        .where("counted IS NOT NULL")
        .selectExpr("*", f"{to_amount('counted - book')} AS adjustment")
        .selectExpr("*", f"{to_amount(variance)} AS variance")
    )


def latest_counts(count_lines: DataFrame) -> DataFrame:
    """Return each item's latest count by date, breaking ties by the highest ``row_no``."""
    latest = expr("max(struct(count_date, row_no, entered_at, qty AS counted)) AS line")
    return (
        count_lines.groupBy("item")
        .agg(latest)
        .selectExpr("item", "line.*")
        .drop("row_no")
    )


def latest_adjustments(counts: Dimension, entries: DataFrame) -> DataFrame:
    """Compute counted minus book for ``latest_counts``. Closing stock needs no earlier counts."""
    prior_entries = counts.attach(entries, "count_date").where(
        f"step < {STOCK_COUNT.step()}"
    )
    return (
        prior_entries.selectExpr("item", "count_date", "-qty AS variance")
        .unionByName(
            counts.rows.withColumnRenamed("counted", "variance"),
            allowMissingColumns=True,
        )
        .groupBy("item", "count_date")
        .agg(
            *exprs(
                "max(entered_at) AS entered_at",
                f"{total_amount('variance')} AS variance",
            )
        )
    )


def _with_stock_kind(changes: DataFrame, items: Dimension) -> DataFrame:
    """Add ``stock_kind`` to each change without joining the changes to the full item dimension.

    Nearly every item is classified and only has lots of its own kind, so the kind can be inferred
    from the lot. Only the exceptions are looked up. A change without a lot is listed the same way
    under either kind.
    """
    lot_flags = changes.groupBy("item").agg(
        *exprs(
            "count(purchase_id) > 0 AS has_lots", "count(batch_id) > 0 AS has_batches"
        )
    )
    kind_matches = "CASE stock_kind WHEN 'purchased' THEN NOT has_batches WHEN 'made' THEN NOT has_lots END"
    mismatches = items.attach_to_totals(lot_flags, "stock_kind").where(
        f"({kind_matches}) IS NOT TRUE"
    )
    kind_expr = "IF(misfit IS NULL, IF(purchase_id IS NULL, 'made', 'purchased'), misfit.stock_kind)"
    return (
        Dimension(mismatches.select("item", "stock_kind"), "item")
        .attach(changes.where("item IS NOT NULL"), "struct(stock_kind) AS misfit")
        .selectExpr("* EXCEPT (misfit)", f"{kind_expr} AS stock_kind")
    )


def stock_changes(
    entries: DataFrame, adjustments: DataFrame, items: Dimension
) -> DataFrame:
    """Combine entries and count variances into stock row changes for classified items.

    Purchased items are listed by purchase lot and made items by batch. Lots of the other kind are
    assigned to the item's row with null ids, so its rows still sum to the total quantity on hand.
    """
    variances = adjustments.selectExpr(
        f"{STOCK_COUNT.step()} AS step", "entered_at", "item", "variance AS qty"
    )
    if items.is_tiny:
        changes = items.attach(entries.unionByName(variances, True), "stock_kind")
    else:
        changes = _with_stock_kind(entries.unionByName(stage(variances), True), items)
    lot_columns = ("purchase_id", "batch_id", "cost")
    return changes.where("stock_kind IS NOT NULL").selectExpr(
        "step",
        "entered_at",
        "item",
        "qty",
        *(f"IF({IS_LISTED_LOT}, {name}, NULL) AS {name}" for name in lot_columns),
    )


def _opening_time(rules: Rules) -> str:
    return f"TIMESTAMP_NTZ'{datetime.combine(rules.opening_date, time(23, 59, 59))}'"


def opening_stock(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build run 0 of the inventory history for new books, with a zero balance for every item."""
    zero_balances = items.selectExpr(
        "item",
        "bigint(NULL) AS purchase_id",
        "bigint(NULL) AS batch_id",
        f"{to_amount('0')} AS qty",
        f"{to_amount('NULL')} AS cost",
    )
    return to_opening_stock(zero_balances, rules)


def to_opening_stock(balances: DataFrame, rules: Rules) -> DataFrame:
    """Convert balances to run 0 history rows, timestamped at 23:59:59 on the opening date."""
    return balances.selectExpr(
        "0L AS run_id",
        "bigint(NULL) AS next_run_id",
        f"{_opening_time(rules)} AS entered_at",
        f"{literal(rules.opening_date)} AS stock_date",
        "'Initialization' AS activity",
        *STOCK_KEY,
        "qty",
        "cost",
    )


def inventory_history(
    opening: DataFrame, changes: DataFrame, steps: DataFrame
) -> DataFrame:
    """Compute the running balance per stock key and run from ``opening`` rows and ``changes``.

    Each row is valid until ``next_run_id``, so a snapshot after any run only needs a filter, and
    the table grows with movements rather than steps times lots. Changes are aggregated per step
    first, so the window has at most five rows per day. The aggregation and window share one
    shuffle, unless a stock key is so skewed that it needs partial aggregation before the shuffle.
    """
    rows = with_run_id(changes, steps).unionByName(opening.drop("next_run_id"), True)
    if is_sample_balanced(changes, STOCK_KEY):
        rows = rows.repartition(*STOCK_KEY)
    run_columns = ("run_id", "step", "stock_date", "activity")
    net_changes = rows.groupBy(*STOCK_KEY, *run_columns).agg(*exprs(*_NET_CHANGE))
    # Put the lot id first so the sort compares numbers instead of a high-volume item's name.
    partition_keys = "coalesce(purchase_id, batch_id), purchase_id, batch_id, item"
    window_spec = f"PARTITION BY {partition_keys} ORDER BY run_id"
    return net_changes.selectExpr(
        "run_id",
        f"lead(run_id) OVER ({window_spec}) AS next_run_id",
        "entered_at",
        f"IF(step IS NULL, stock_date, {step_date()}) AS stock_date",
        f"IF(step IS NULL, activity, {_STOCK_ACTIVITY}) AS activity",
        *STOCK_KEY,
        f"{to_amount(f'sum(qty) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)')} AS qty",
        "cost",
    )


def closing_stock(
    changes: DataFrame, items: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the closing balance per stock key for ``items`` without building the history."""
    opening_step = SALES.step(literal(rules.opening_date))
    opening = items.selectExpr(
        "item", f"{opening_step} AS step", f"{_opening_time(rules)} AS entered_at"
    )
    aggregates = (
        f"{total_amount()} AS qty",
        "max(cost) AS cost",
        f"max({_STEP_TIME_SORT_KEY}) AS moment",
    )
    return (
        changes.unionByName(opening, allowMissingColumns=True)
        .groupBy(*STOCK_KEY)
        .agg(*exprs(*aggregates))
        .selectExpr("*", f"pmod(moment, {_MAX_SECONDS}) AS seconds")
        .selectExpr("*", f"int((moment - seconds) DIV {_MAX_SECONDS}) AS step")
        .selectExpr(
            "* EXCEPT (moment, seconds, step)",
            f"{_BEFORE_ALL_TIMES} + CAST(nullif(seconds, 0) AS INTERVAL SECOND) AS entered_at",
            f"{step_date()} AS stock_date",
            f"IF(step = {opening_step}, 'Initialization', {_STOCK_ACTIVITY}) AS activity",
        )
    )


def latest_balances(history: DataFrame) -> DataFrame:
    """Return the history rows that have not been superseded."""
    return history.where("next_run_id IS NULL")


def current_inventory(balances: DataFrame, items: Dimension) -> DataFrame:
    """Enrich stock balances with item attributes for use in dashboards."""
    return items.attach(balances, *ITEM_ATTRIBUTES).selectExpr(
        "entered_at",
        "stock_date",
        "activity",
        "item",
        *ITEM_ATTRIBUTES,
        "purchase_id",
        "batch_id",
        "qty",
        "cost",
    )


def snapshots_after(history: DataFrame, run_ids: Iterable[int]) -> DataFrame:
    """Return a full stock snapshot after each of ``run_ids``, including exhausted lots.

    A snapshot's date is its latest ``stock_date``. These dates, one per run, are broadcast.
    """
    runs = (
        f"CAST(array({', '.join(map(literal, sorted(set(run_ids))))}) AS ARRAY<BIGINT>)"
    )
    runs_in_range = (
        f"filter({runs}, run -> run >= run_id AND (run < next_run_id) IS NOT FALSE)"
    )
    columns = (*STOCK_KEY, "entered_at", "stock_date", "activity", "qty", "cost")
    rows = history.selectExpr(f"explode({runs_in_range}) AS run_id", *columns)
    dates = rows.groupBy("run_id").agg(expr("max(stock_date) AS snapshot_date"))
    return rows.join(broadcast(dates), "run_id").select(
        "run_id", "snapshot_date", *columns
    )


def quarterly_snapshots(history: DataFrame, steps: DataFrame) -> DataFrame:
    """Return a full stock snapshot after the last step of each quarter with activity.

    Each history row is replicated only for the quarter ends at which it is valid. The broadcast
    tables have one row per step or quarter, so their size is bounded by the date range.
    """
    quarter_end = f"last_day(add_months(trunc({step_date()}, 'quarter'), 2))"
    calendar = steps.selectExpr(
        "run_id",
        f"{quarter_end} AS quarter_end",
        f"dense_rank() OVER (ORDER BY {quarter_end} DESC) AS quarters_back",
    )
    closing_runs = calendar.groupBy("quarters_back", "quarter_end").agg(
        *exprs("max(run_id) AS run_id")
    )
    opening_run = calendar.selectExpr(
        "0L AS run_id", "max(quarters_back) AS quarters_back"
    )
    run_quarters = calendar.drop("quarter_end").unionByName(opening_run)
    newest_quarter = "coalesce(superseded, 0) + 1"
    return (
        history.join(broadcast(run_quarters.toDF("run_id", "oldest")), "run_id")
        .join(
            broadcast(run_quarters.toDF("next_run_id", "superseded")),
            "next_run_id",
            "left",
        )
        .where(f"{newest_quarter} <= oldest")
        .selectExpr(
            "* EXCEPT (run_id)",
            f"explode(sequence({newest_quarter}, oldest)) AS quarters_back",
        )
        .join(broadcast(closing_runs), "quarters_back")
        .selectExpr(
            "quarter_end", "run_id", *STOCK_KEY, "qty", "cost", "stock_date", "activity"
        )
    )
