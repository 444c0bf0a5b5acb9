"""Test rework chains and paths longer than those in the sample tables."""

from lotbook.reports.rework import rework_chains, rework_item_paths
from tests.support import LARGE_SCALE_CONF, make_df, settings, sorted_tuples


def test_long_chains_resolve_to_produced_batch_or_rework_without_input(spark):
    ledger_df = spark.range(2, 151).selectExpr(
        "IF(id = 101, NULL, id - 1) AS input_batch_id",
        "id AS output_batch_id",
        "'x' output_item",
    )
    batches_df = spark.range(1, 151).selectExpr(
        "id AS batch_id", "string(id) AS item", "0 AS made_step"
    )
    roots = {batch: 1 if batch < 101 else 101 for batch in range(2, 151)}
    actual = sorted_tuples(
        rework_chains(ledger_df, batches_df),
        "batch_id",
        "root_batch_id",
        "root_item",
        "depth",
    )
    assert actual == [
        (batch, root, str(root), batch - root) for batch, root in roots.items()
    ]


def test_paths_traverse_cycles_and_exclude_self_pairs(spark):
    cycle = "abcdefg"
    edges = [*zip(cycle, cycle[1:] + cycle[0]), ("a", "b"), ("c", "c")]
    actual = sorted_tuples(
        rework_item_paths(
            make_df(spark, "input_item string, output_item string", edges)
        )
    )
    hops = {
        (x, y): (cycle.index(y) - cycle.index(x)) % len(cycle)
        for x in cycle
        for y in cycle
    }
    assert actual == [(*pair, count) for pair, count in hops.items() if count]


def test_finds_all_paths_through_salted_hot_key(spark):
    edges = [*((f"in{n}", "hub") for n in range(40)), ("hub", "out")]
    with settings(spark, LARGE_SCALE_CONF):
        paths_df = rework_item_paths(
            make_df(spark, "input_item string, output_item string", edges)
        )
    assert sorted_tuples(paths_df.groupBy("to_item", "hops").count()) == [
        ("hub", 1, 40),
        ("out", 1, 1),
        ("out", 2, 40),
    ]
