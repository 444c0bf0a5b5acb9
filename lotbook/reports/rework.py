"""Rework reports: added cost, rule violations and lineage."""

from functools import reduce

from pyspark.sql import DataFrame

from lotbook.activities import step_date
from lotbook.functions.amounts import total_amount
from lotbook.functions.sql import exprs
from lotbook.operators.skew import Dimension, salted_join, without_broadcast
from lotbook.operators.validation import failed_checks
from lotbook.runtime import stage


def rework_cost_uplift(
    rework_ledger: DataFrame, production_lots: DataFrame
) -> DataFrame:
    """Aggregate the added material cost and outcomes of reworked units by input and output item."""
    id_cols = ("input_batch_id", "output_batch_id")
    units = stage(
        rework_ledger.dropna(subset=id_cols).select(
            "input_item", "output_item", *id_cols
        )
    )
    batch_ids = units.selectExpr(f"explode(array({', '.join(id_cols)})) AS batch_id")
    lots = production_lots.select("batch_id", "cost", "status")
    lots = stage(lots.join(without_broadcast(batch_ids), "batch_id", "left_semi"))
    inputs = lots.where("status = 'Cannibalized'").selectExpr(
        "batch_id AS input_batch_id", "cost AS input_cost"
    )
    outputs = lots.selectExpr(
        "batch_id AS output_batch_id", "cost AS output_cost", "status"
    )
    return (
        units.join(without_broadcast(inputs), "input_batch_id")
        .join(without_broadcast(outputs), "output_batch_id")
        .groupBy("input_item", "output_item")
        .agg(
            *exprs(
                "count(*) AS units",
                f"{total_amount('input_cost')} AS input_cost",
                f"{total_amount('output_cost')} AS output_cost",
                f"{total_amount('output_cost - input_cost')} AS uplift",
                "count_if(status = 'Exhausted') AS sold",
                "count_if(status = 'Cannibalized') AS reworked_again",
            )
        )
    )


def rework_rule_audit(rework_log: DataFrame, items: Dimension) -> DataFrame:
    """Return reworks that do not convert a known item to another of the same style and category."""
    df = rework_log.select("row_no", "input_item", "output_item")
    df = items.attach(df, "struct(style, category) AS input", on="input_item")
    df = items.attach(df, "struct(style, category) AS output", on="output_item")
    both_known = "input IS NOT NULL AND output IS NOT NULL"
    checks = {
        "unknown_input": "input IS NULL",
        "unknown_output": "output IS NULL",
        "same_item": f"{both_known} AND input_item = output_item",
        "other_style": f"{both_known} AND NOT input.style <=> output.style",
        "other_category": f"{both_known} AND NOT input.category <=> output.category",
    }
    return failed_checks(df, checks).select(
        "row_no", "problem", "input_item", "output_item"
    )


def rework_chains(rework_ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Trace the lineage of each rework output batch back to its root batch.

    Uses pointer jumping, so the number of iterations is logarithmic in the longest chain's length.
    A batch is a rework input at most once, so the joins are not skewed.
    """
    chains = stage(
        rework_ledger.selectExpr(
            "output_batch_id AS batch_id",
            "output_item AS item",
            "coalesce(input_batch_id, output_batch_id) AS root_batch_id",
            "int(input_batch_id IS NOT NULL) AS depth",
            "input_batch_id IS NULL AS is_traced",
        )
    )
    while not (unresolved := chains.where("NOT is_traced")).isEmpty():
        ancestors = chains.selectExpr(
            "batch_id AS root_batch_id",
            "struct(root_batch_id, depth, is_traced) AS onward",
        )
        extended_chains = unresolved.join(
            ancestors, "root_batch_id", "left"
        ).selectExpr(
            "batch_id",
            "item",
            "coalesce(onward.root_batch_id, root_batch_id) AS root_batch_id",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.is_traced, true) AS is_traced",
        )
        chains = stage(chains.where("is_traced").union(extended_chains))
    roots = batches.selectExpr(
        "batch_id AS root_batch_id",
        "item AS root_item",
        f"{step_date('made_step')} AS root_date",
    )
    return chains.join(roots, "root_batch_id").selectExpr(
        "batch_id", "item", "root_batch_id", "root_item", "root_date", "depth"
    )


def rework_item_paths(rework_orders: DataFrame) -> DataFrame:
    """Compute the transitive closure of the item rework graph, with the minimum ``hops`` per pair.

    Runs a breadth-first search from all items at once; each iteration expands only the frontier.
    The join is salted to spread paths that end at a hub item (a hot key) across several tasks.
    """
    join_keys = ["from_item", "to_item"]
    edges = stage(
        rework_orders.selectExpr(
            "input_item AS from_item", "output_item AS to_item", "1 AS hops"
        )
        .where("from_item != to_item")
        .distinct()
    )
    next_hops = edges.selectExpr("from_item AS to_item", "to_item AS next_item")
    layers = [edges]
    while not layers[-1].isEmpty():
        candidates = (
            salted_join(layers[-1], next_hops, ["to_item"])
            .selectExpr("from_item", "next_item AS to_item", "hops + 1 AS hops")
            .where("from_item != to_item")
            .distinct()
        )
        layers.append(
            stage(
                candidates.join(reduce(DataFrame.union, layers), join_keys, "left_anti")
            )
        )
    return reduce(DataFrame.union, layers)
