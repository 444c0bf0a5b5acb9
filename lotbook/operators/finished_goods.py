"""Allocate finished units to sales and teardowns.

Batch ids increase over time and batches are never returned, so an item's units form a simple FIFO
queue. Running totals give each request's position in that queue; no row-by-row scan is needed.
"""

from pyspark.sql import DataFrame

from lotbook.activities import REWORK, SALES, is_activity_step, step_activity, step_date
from lotbook.functions.amounts import to_amount
from lotbook.functions.sql import literal
from lotbook.operators.ordering import OrderedGroups, explode_range
from lotbook.operators.skew import find_skewed_keys
from lotbook.rules import DEFAULT_RULES, Rules
from lotbook.runtime import max_group_rows

SALE_DETAIL_COLUMNS = ("event_id", "event_name", "subcategory")

_RANGES_PER_TASK = 4


def build_withdrawal_requests(
    rework_orders: DataFrame, sales_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union teardowns and sales of manufactured goods into requests for whole units."""
    teardowns = rework_orders.selectExpr(
        "input_item AS item",
        f"{REWORK.step()} AS step",
        "row_no",
        "qty AS wanted",
        "entered_at",
    )
    is_manufactured = f"NOT subcategory <=> {literal(rules.resale_subcategory)}"
    sales = sales_lines.where(f"{is_manufactured} AND qty >= 1").selectExpr(
        "item",
        f"{SALES.step()} AS step",
        "row_no",
        "bigint(floor(qty)) AS wanted",
        "entered_at",
        *SALE_DETAIL_COLUMNS,
    )
    return sales.unionByName(teardowns, allowMissingColumns=True)


def assign_queue_positions(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign each production run and request a position in its item's queue.

    A run fills the ``supplied`` positions after ``position``, and a request consumes the
    ``served`` positions after it. Unmet demand before a request is the running maximum of
    cumulative demand minus cumulative supply. ``seq`` is a run's first batch id or a request's
    ``row_no``.
    """
    supply = runs.selectExpr(
        "item",
        "step",
        "first_batch_id AS seq",
        "units AS supplied",
        "0L AS wanted",
        "entered_at",
    )
    demand = requests.selectExpr("* EXCEPT (row_no)", "row_no AS seq", "0L AS supplied")
    events = demand.unionByName(supply, allowMissingColumns=True)
    fits_in_task = find_skewed_keys(
        events, ["item"], "sum(greatest(supplied, 1))"
    ).isEmpty()
    max_group_size = max_group_rows(events.sparkSession) if fits_in_task else None
    with_totals = (
        OrderedGroups(events, ["item"], ["step", "wanted = 0", "seq"], max_group_size)
        .add_sums(supplied_before="supplied", wanted_before="wanted")
        .add_peaks(lost_before="wanted_before + wanted - supplied_before - supplied")
        .rows
    )
    allocated_before = "(wanted_before - lost_before)"
    queue = with_totals.selectExpr(
        "* EXCEPT (supplied_before, wanted_before, lost_before)",
        f"IF(wanted = 0, supplied_before, {allocated_before}) AS position",
        f"least(wanted, supplied_before - {allocated_before}) AS served",
    )
    return queue if fits_in_task else queue.repartition("item", "seq")


def allocate_units(queue: DataFrame) -> DataFrame:
    """Return one row per unit, with its consuming request, and one per request with a shortage.

    Sorted by position, a request directly follows the unit it consumes. Any range of positions
    can be matched independently, so an item whose queue is in one partition needs no shuffle.
    A request's shortage is its ``unit`` 0, which occupies no position and may sort anywhere.
    """
    units = explode_range(
        queue, "IF(served < wanted, 0, 1)", "greatest(supplied, served)", "unit"
    )
    request_cols = (
        "step AS taken_step",
        "entered_at AS taken_at",
        "seq AS row_no",
        "unit AS unit_no",
    )
    request_struct = f"IF(wanted > 0 AND unit > 0, struct({', '.join((*request_cols, *SALE_DETAIL_COLUMNS))}), NULL)"
    range_size = max(max_group_rows(queue.sparkSession) // _RANGES_PER_TASK, 1)
    position_window = (
        f"PARTITION BY item, place DIV {range_size} ORDER BY place, unit = 0, wanted"
    )
    passthrough_cols = ("item", "step", "seq", "entered_at", "wanted", "served", "unit")
    return (
        units.selectExpr("*", "IF(unit = 0, seq, position + unit) AS place")
        .selectExpr(
            *passthrough_cols,
            f"lead({request_struct}) OVER ({position_window}) AS taker",
        )
        .where("wanted = 0 OR unit = 0")
        .select(*passthrough_cols, "taker.*")
    )


def get_batch_outcomes(allocations: DataFrame) -> DataFrame:
    """Return one row per batch with its consuming request; ``taken_step`` is null if it has none."""
    return allocations.where("wanted = 0").selectExpr(
        "item",
        "seq + unit - 1 AS batch_id",
        "seq AS first_batch_id",
        "step AS made_step",
        "* EXCEPT (item, step, seq, wanted, served, unit)",
    )


def short_requests(allocations: DataFrame) -> DataFrame:
    """Return the requests that were not completely filled."""
    return allocations.where("served < wanted").select(
        "item", "step", "seq", "wanted", "served"
    )


def filter_reworked(batch_outcomes: DataFrame) -> DataFrame:
    """Return the outcomes of batches that were torn down for rework."""
    return batch_outcomes.where(is_activity_step(REWORK, "taken_step"))


def filter_sold(batch_outcomes: DataFrame) -> DataFrame:
    """Return the outcomes of batches that were sold."""
    return batch_outcomes.where(is_activity_step(SALES, "taken_step"))


def finished_withdrawals(queue: DataFrame, batch_outcomes: DataFrame) -> DataFrame:
    """Return one row per requested unit with its allocated batch, or null if out of stock."""
    served = batch_outcomes.where("taken_step IS NOT NULL").selectExpr(
        "taken_step AS step", "row_no", "item", "unit_no", "batch_id"
    )
    unserved = explode_range(queue, "served + 1", "wanted", "unit_no").selectExpr(
        "step", "seq AS row_no", "item", "unit_no"
    )
    return served.unionByName(unserved, allowMissingColumns=True).selectExpr(
        f"IF({is_activity_step(SALES)}, 'Sale', 'Teardown') AS kind",
        "row_no",
        "item",
        "unit_no",
        f"{step_date()} AS taken_date",
        "batch_id",
    )


def unit_shortages(queue: DataFrame) -> DataFrame:
    """Return the sales lines and teardowns with a shortage of finished units."""
    return queue.where("served < wanted").selectExpr(
        f"IF({is_activity_step(SALES)}, 'produced', 'teardown') AS kind",
        "seq AS ref_id",
        "item",
        f"{step_date()} AS short_date",
        f"{to_amount('wanted')} AS wanted",
        f"{to_amount('wanted - served')} AS missing",
        f"{step_activity()} AS activity",
    )


def rework_ledger(units: DataFrame, batch_outcomes: DataFrame) -> DataFrame:
    """Return one row per reworked unit with its input batch, if any, and its output batch."""
    inputs = filter_reworked(batch_outcomes).selectExpr(
        "row_no", "unit_no", "batch_id AS input_batch_id"
    )
    outputs = units.where(is_activity_step(REWORK))
    return outputs.join(inputs, ["row_no", "unit_no"], "left").selectExpr(
        "row_no",
        "unit_no",
        "rework_id",
        "entered_at",
        f"{step_date()} AS rework_date",
        "input_item",
        "input_batch_id",
        "item AS output_item",
        "batch_id AS output_batch_id",
        "1L AS qty",
    )
