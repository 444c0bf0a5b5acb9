"""Compare FIFO lot allocation with a brute-force reference that allocates one unit at a time."""

import random
from collections import Counter, defaultdict

import pytest

from lotbook.operators import fifo_blocks
from lotbook.operators.fifo import allocate_lots
from lotbook.operators.fifo_blocks import split_into_blocks
from lotbook.operators.fifo_queue import allocate_queues
from lotbook.runtime import MAX_GROUP_ROWS
from tests.support import LARGE_SCALE_CONF, make_df, settings, sorted_tuples

RECEIPTS_SCHEMA = "item string, step int, lot_id long, qty long, cost long"
DRAWS_SCHEMA = "item string, step int, seq long, qty long, return_step int"
SPLIT_CONFS = {
    "whole_items": {},
    "blocks_of_several_lots": LARGE_SCALE_CONF | {MAX_GROUP_ROWS: "56"},
    "blocks_of_few_lots": LARGE_SCALE_CONF,
    "a_block_per_lot": LARGE_SCALE_CONF | {MAX_GROUP_ROWS: "1"},
}


def random_history(seed):
    """Generate item histories of mixed size with unordered IDs, shortages, big lots and returns."""
    rng, receipts, draws = random.Random(seed), [], []
    for i in range(40):
        item = f"item{i}"
        num_lots = rng.choice([0, 2, 30])
        num_draws = rng.choice([0, 3, 60])
        for _ in range(num_lots):
            lot_id = rng.randrange(-5, 55)
            qty = rng.choice([1, 2, 4, 9, 14, 90])
            cost = lot_id * 1250 if lot_id % 5 else None
            receipts.append((item, rng.randrange(20), lot_id, qty, cost))
        for seq in range(num_draws):
            step = rng.randrange(20)
            qty = rng.choice([1, 4, 4, 8, 60])
            return_step = step + rng.randint(1, 5) if rng.random() < 0.4 else None
            draws.append((item, step, seq, qty, return_step))
    return receipts, draws


def brute_force_fifo(receipts, draws):
    units_by_item = defaultdict(list)
    costs = {}
    allocations = []
    for item, step, lot_id, qty, cost in receipts:
        units_by_item[item] += [[lot_id, step] for _ in range(qty)]
        costs[lot_id] = cost
    for item, step, seq, qty, return_step in sorted(draws, key=lambda draw: draw[:3]):
        allocated_units = sorted(
            unit for unit in units_by_item[item] if unit[1] <= step
        )[:qty]
        for unit in allocated_units:
            unit[1] = return_step or float("inf")
        lot_ids = [lot_id for lot_id, _ in allocated_units] + [None] * (
            qty - len(allocated_units)
        )
        for lot_id, count in Counter(lot_ids).items():
            allocations.append(
                (item, seq, lot_ids.index(lot_id), lot_id, count, costs.get(lot_id))
            )
    return sorted(allocations, key=lambda allocation: allocation[:3])


def collect_allocations(spark, receipts, draws):
    allocations_df = allocate_lots(
        make_df(spark, RECEIPTS_SCHEMA, receipts), make_df(spark, DRAWS_SCHEMA, draws)
    )
    return sorted_tuples(
        allocations_df, "item", "seq", "qty_before", "lot_id", "qty", "cost"
    )


@pytest.mark.parametrize("split", SPLIT_CONFS)
def test_random_histories_match_brute_force(spark, split):
    receipts, draws = random_history(7)
    with settings(spark, SPLIT_CONFS[split]):
        assert collect_allocations(spark, receipts, draws) == brute_force_fifo(
            receipts, draws
        )


def test_items_with_increasing_ids_and_no_returns_skip_sequential_scan(spark):
    receipts, draws = random_history(9)
    sorted_receipts = sorted(receipts, key=lambda receipt: receipt[1])
    receipts = [
        (*lot[:2], n, lot[3], n or None) for n, lot in enumerate(sorted_receipts)
    ]
    draws = [(*draw[:4], None) for draw in draws]
    rows = [(*receipt, None, None) for receipt in receipts] + [
        (*draw, None, 0) for draw in draws
    ]
    rows += [("late", 1, 7, 1, 1, None, None), ("late", 2, 6, 1, 1, None, None)]
    rows += [("lent", 1, 1, 1, None, 2, 0)]
    schema = (
        RECEIPTS_SCHEMA.replace("lot_id", "seq") + ", return_step int, qty_before long"
    )
    allocations_df, remaining_df = allocate_queues(make_df(spark, schema, rows))
    actual = sorted_tuples(
        allocations_df, "item", "seq", "qty_before", "lot_id", "qty", "cost"
    )
    assert actual == brute_force_fifo(receipts, draws)
    assert sorted_tuples(remaining_df, "item") == [("late",), ("late",), ("lent",)]


def test_later_iterations_process_only_unconverged_items_and_steps(spark, monkeypatch):
    iterations = []
    original_with_stretches = fifo_blocks._with_stretches

    def spy_with_stretches(calendar):
        iterations.append(sorted_tuples(calendar.groupBy("item").min("step")))
        return original_with_stretches(calendar)

    monkeypatch.setattr(fifo_blocks, "_with_stretches", spy_with_stretches)
    receipts = [
        (item, 0, lot_id, 1, 1) for item in ("frame", "mat") for lot_id in range(20)
    ]
    draws = [("frame", step, step, 7, step + 1) for step in (1, 2)] + [
        ("mat", 1, 1, 3, None)
    ]
    with settings(spark, LARGE_SCALE_CONF):
        assert collect_allocations(spark, receipts, draws) == brute_force_fifo(
            receipts, draws
        )
    assert iterations == [[("frame", 0), ("mat", 0)], [("frame", 2)], [("frame", 3)]]


def test_draws_and_intervals_spanning_multiple_buckets_are_matched_once(
    spark, monkeypatch
):
    monkeypatch.setattr("lotbook.operators.fifo_blocks._DRAWS_PER_BUCKET", 1)
    receipts, draws = random_history(8)
    with settings(spark, SPLIT_CONFS["blocks_of_several_lots"]):
        assert collect_allocations(spark, receipts, draws) == brute_force_fifo(
            receipts, draws
        )


def test_block_allocation_converges_when_units_are_repeatedly_reused(spark):
    receipts = [("frame", 0, lot_id, 1, 1) for lot_id in range(20)]
    draws = [("frame", step, step, 7, step + 1) for step in range(1, 6)]
    with settings(spark, LARGE_SCALE_CONF):
        assert collect_allocations(spark, receipts, draws) == brute_force_fifo(
            receipts, draws
        )


@pytest.mark.parametrize("split", ["whole_items", "a_block_per_lot"])
def test_extreme_quantities_and_ids_do_not_lose_precision(spark, split):
    max_value = 10**18 - 1
    min_id = -(2**63)
    max_id = 2**63 - 1
    receipts = [
        ("sand", 0, min_id, max_value, max_value),
        ("sand", 0, max_id, max_value, 1),
    ]
    receipts += [("sand", 1, lot_id, max_value, 0) for lot_id in range(20)]
    draws = [("sand", 0, 1, 1, None), ("sand", 0, 2, max_value, None)]
    with settings(spark, SPLIT_CONFS[split]):
        assert collect_allocations(spark, receipts, draws) == [
            ("sand", 1, 0, min_id, 1, max_value),
            ("sand", 2, 0, min_id, max_value - 1, max_value),
            ("sand", 2, max_value - 1, max_id, 1, 1),
        ]


def test_hot_key_blocks_do_not_exceed_max_group_rows(spark):
    """A lot with half the stock and a step with half the demand are both split across tasks."""
    receipts_df = spark.range(2000).selectExpr(
        "'sleeve' AS item",
        "int(id % 3) step",
        "id seq",
        "IF(id = 700, 10000L, 5) qty",
        "1L cost",
    )
    draws_df = spark.range(20_000).selectExpr(
        "'sleeve' AS item",
        "int(IF(id < 10000, 5, id % 40)) AS step",
        "id AS seq",
        "1L AS qty",
        "int(NULL) AS return_step",
    )
    with settings(spark, {MAX_GROUP_ROWS: "500"}):
        blocks = split_into_blocks(receipts_df, draws_df)
    assert (
        blocks.events.groupBy("block").count().selectExpr("max(count)").first()[0]
        <= 500
    )
    assert (
        blocks.events.where("qty_before IS NOT NULL").count() + blocks.fills.count()
        == 20_000
    )


def test_items_with_returns_skip_queue_detection_sort(spark, monkeypatch):
    sorted_items = set()

    def spy_allocate_queues(events):
        sorted_items.update(sorted_tuples(events, "item"))
        return allocate_queues(events)

    monkeypatch.setattr("lotbook.operators.fifo.allocate_queues", spy_allocate_queues)
    receipts = [
        (item, 0, lot_id, 2, 1) for item in ("frame", "mat") for lot_id in range(3)
    ]
    draws = [("frame", 1, 1, 5, 2), ("frame", 3, 2, 7, None), ("mat", 1, 1, 3, None)]
    with settings(spark, {MAX_GROUP_ROWS: "6"}):
        assert collect_allocations(spark, receipts, draws) == brute_force_fifo(
            receipts, draws
        )
    assert sorted_items == {("mat",)}
