"""Scalability tests for checkpoint retention, shuffles and broadcasts."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from lotbook.activities import PRODUCTION, PURCHASE, SALES, Step
from lotbook.operators import finished_goods, sheets, stock
from lotbook.operators.fifo_queue import allocate_queues
from lotbook.operators.ordering import number_by_period
from lotbook.operators.skew import Dimension
from lotbook.plans import merges
from lotbook.plans.books import BooksBeforeCutoff
from lotbook.plans.continuation import IncrementalLedgers
from lotbook.plans.ledgers import Ledgers
from lotbook.plans.posting import build_books
from lotbook.queries.stock import stock_movements, style_print_totals
from lotbook.reports.costs import stock_value_rollforward
from lotbook.reports.rework import rework_cost_uplift
from lotbook.runtime import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, stage
from lotbook.sources.store import TableStore
from tests.example import example_tables
from tests.support import (
    make_df,
    settings,
    make_sources,
    sorted_tuples,
    write_tables,
    written_plans,
)
from tests.test_fifo import collect_allocations, brute_force_fifo
from tests.test_posting import filter_through_step


def stage_folders(spark) -> set[Path]:
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )


def test_interrupted_posting_cleans_up_its_checkpoints(spark, tmp_path, monkeypatch):
    staged = [stage(spark.range(3))]

    def failing_draft(*_):
        staged.append(stage(spark.range(5)))
        raise OSError("interrupted")

    monkeypatch.setattr(TableStore, "draft", failing_draft)
    before = stage_folders(spark)
    with pytest.raises(OSError, match="interrupted"):
        build_books(make_sources(spark, example_tables()), str(tmp_path))
    assert stage_folders(spark) <= before
    assert staged[0].count() == 3


def test_lot_draws_retains_only_final_checkpoint(spark):
    ledgers = Ledgers(make_sources(spark, example_tables()))
    ledgers.gather("fates", "recipes", "purchases")
    before = stage_folders(spark)
    assert not ledgers.lot_draws.isEmpty()
    assert len(stage_folders(spark) - before) == 1


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""
    return lambda df, mode="simple": df.explain(mode) or capsys.readouterr().out


def test_rework_requests_do_not_broadcast_large_item_master(spark, plan_of):
    sources = make_sources(spark, example_tables())
    with settings(spark, {MAX_BROADCAST_BYTES: "4000"}):
        items = Ledgers(sources).items
    assert "Broadcast" in plan_of(items.attach(sources["purchase_log"], "style"))
    requests = sheets.rework_requests(sources["rework_log"], items)
    assert "Broadcast" not in plan_of(requests)
    assert sorted_tuples(requests) == sorted_tuples(Ledgers(sources).rework_requests)


@pytest.fixture(scope="module")
def first_days(spark, tmp_path_factory):
    """Return the example books before any teardown, and the physical plans that built them."""
    last_step = (date(2025, 1, 3), SALES.priority)
    path = str(tmp_path_factory.mktemp("first_days"))
    with written_plans(spark, pytest.MonkeyPatch()) as plans:
        books = build_books(
            make_sources(spark, filter_through_step(example_tables(), last_step)), path
        )
    return BooksBeforeCutoff(books, Step(*last_step).following()), plans.getvalue()


def test_opening_stock_respects_broadcast_limit_after_item_master_edit(
    spark, first_days, plan_of
):
    (prior_books, _), tables = first_days, example_tables()
    tables["item_master"] = [
        row for row in tables["item_master"] if row["item"] != "FOX-Stk"
    ]
    changed_items = make_df(spark, "item string", [("FOX-Stk",)])
    incremental = IncrementalLedgers(
        Ledgers(make_sources(spark, tables)), prior_books, changed_items
    )
    incremental.gather("count_adjustments")
    with settings(spark, {MAX_BROADCAST_BYTES: "0"}):
        opening_stock = incremental.opening_stock
    assert "Broadcast" not in plan_of(opening_stock)
    items = set(sorted_tuples(opening_stock, "item"))
    assert items and ("FOX-Stk",) not in items


def test_teardown_scans_emptied_and_open_partitions_but_skips_closed(spark, first_days):
    prior_books, _ = first_days
    incremental = IncrementalLedgers(
        Ledgers(make_sources(spark, example_tables())), prior_books, None
    )
    kinds = make_df(spark, "kind string", [("closed",), ("emptied",), ("open",)])
    partitions = kinds.selectExpr("kind", "kind || '-2025-01' AS part")
    scanned_partitions = partitions.where(
        incremental.change("current_inventory").replaces
    )
    assert sorted_tuples(scanned_partitions, "kind") == [("emptied",), ("open",)]


def test_build_derives_inventory_from_stored_history_without_shuffle(first_days):
    _, plans = first_days
    (inventory_plan,) = (
        plan for plan in plans.split("== Physical Plan ==") if "FileScan" in plan
    )
    assert (
        "final_product" in inventory_plan
        and "Exchange hashpartitioning" not in inventory_plan
    )


def test_stock_deltas_are_merged_without_a_join(spark, tmp_path, monkeypatch):
    lots = spark.range(4).selectExpr("id AS purchase_id", "bigint(NULL) AS batch_id")
    deltas = lots.selectExpr(
        "*", "'tape' AS item", "2 AS qty", "3 AS cost", "1L AS run_id"
    )
    store = TableStore.open(spark, str(tmp_path))
    store = merges.merge_stock_deltas(store, "first", deltas.where("purchase_id < 3"))
    with written_plans(spark, monkeypatch) as plans:
        store = merges.merge_stock_deltas(
            store, "second", deltas.where("purchase_id > 1")
        )
    assert "Join" not in plans.getvalue()
    assert sorted_tuples(store["stock"], "purchase_id", "qty") == [
        (0, 2),
        (1, 2),
        (2, 4),
        (3, 2),
    ]


@pytest.mark.parametrize("limit, shuffles", [("100", 1), ("6", 3)])
def test_unit_allocation_shuffles_once_unless_group_limit_exceeded(
    spark, plan_of, limit, shuffles
):
    key_schema = "item string, step int, entered_at timestamp_ntz"
    run_rows = [("card", 2, None, 10, 3), ("card", 10, None, 20, 2)]
    request_rows = [
        ("card", 1, None, 2, 1),
        ("card", 4, None, 1, 4),
        ("card", 12, None, 4, 1),
    ]
    runs = make_df(spark, f"{key_schema}, first_batch_id long, units long", run_rows)
    detail_schema = "event_id long, event_name string, subcategory string"
    requests = make_df(
        spark, f"{key_schema}, row_no long, wanted long, {detail_schema}", request_rows
    )
    with settings(spark, {MAX_GROUP_ROWS: limit}):
        allocations = finished_goods.allocate_units(
            finished_goods.assign_queue_positions(runs, requests)
        )
    assert plan_of(allocations).count("Exchange") == shuffles
    outcomes = sorted_tuples(
        finished_goods.get_batch_outcomes(allocations), "batch_id", "row_no", "unit_no"
    )
    assert outcomes == [
        (10, 1, 1),
        (11, 1, 2),
        (12, 1, 3),
        (20, 4, 1),
        (21, None, None),
    ]
    assert sorted_tuples(
        finished_goods.short_requests(allocations), "seq", "served"
    ) == [(1, 3), (2, 0)]


def test_number_by_period_colocates_consecutive_periods(spark, plan_of):
    df = spark.range(60_000).selectExpr("id", "int(id DIV 1000) AS day")
    numbered = number_by_period(df, "day", ["id"], "number", after=7)
    assert len(re.findall(r"\bExchange", plan_of(numbered))) == 1
    actual = numbered.selectExpr(
        "spark_partition_id()", "day", "number - id"
    ).distinct()
    assert sorted_tuples(actual.toDF("task", "day", "shift")) == [
        (day // 25, day, 8) for day in range(60)
    ]


def test_numbered_sales_are_written_without_rebalance(first_days):
    _, plans = first_days
    (sales_plan,) = (
        plan for plan in plans.split("== Physical Plan ==") if "sales_id" in plan
    )
    assert "REBALANCE" not in sales_plan


def test_low_volume_items_skip_queue_allocation(spark, monkeypatch):
    queued_items = set()

    def spy_allocate_queues(events):
        queued_items.update(sorted_tuples(events, "item"))
        return allocate_queues(events)

    monkeypatch.setattr("lotbook.operators.fifo.allocate_queues", spy_allocate_queues)
    items = ["mat"] * 3 + [f"print{n}" for n in range(20)]
    receipts = [(item, 0, n, 2, 1) for n, item in enumerate(items)]
    draws = [(item, 1, n, 3, None) for n, item in enumerate(items)]
    with settings(spark, {MAX_GROUP_ROWS: "32"}):
        assert collect_allocations(spark, receipts, draws) == brute_force_fifo(
            receipts, draws
        )
    assert queued_items == {("mat",)}


def test_movements_are_numbered_without_fingerprinting_sources(
    spark, tmp_path, monkeypatch
):
    with written_plans(spark, monkeypatch) as plans:
        stock_movements(spark, write_tables(tmp_path, example_tables()))
    assert "run_id" in plans.getvalue() and "fingerprint" not in plans.getvalue()


def test_quantity_report_skips_per_batch_cost_aggregation(spark, tmp_path, monkeypatch):
    with written_plans(spark, monkeypatch) as plans:
        style_print_totals(spark, write_tables(tmp_path, example_tables()))
    assert "Aggregate(keys=[item" in plans.getvalue()
    assert "Aggregate(keys=[batch_id" not in plans.getvalue()


def test_stock_changes_avoid_sort_merge_join_with_large_item_master(spark, plan_of):
    item_kinds = [
        ("mat", "purchased"),
        ("card", "made"),
        ("easel", None),
        ("tape", "purchased"),
    ]
    item_kinds += [(f"print{n}", "made") for n in range(30)]
    item_master = make_df(spark, "item string, stock_kind string", item_kinds)
    mixed_lot_items = ("mat", "card", "easel", "unknown", None)
    lots = [(item, *ids) for item in mixed_lot_items for ids in ((1, None), (None, 2))]
    lots += [("tape", 3, None), ("print0", None, 4)]
    null_entered_at = "CAST(NULL AS TIMESTAMP_NTZ) AS entered_at"
    entries = make_df(
        spark, "item string, purchase_id long, batch_id long", lots
    ).selectExpr("*", "9 AS step", null_entered_at, "1 AS qty", "2 AS cost")
    counted_items = make_df(
        spark, "item string", [("tape",), ("print1",), ("easel",), ("stray",)]
    )
    counts = counted_items.selectExpr(
        "*", "DATE'2025-01-02' count_date", null_entered_at, "5 variance"
    )
    expected = sorted_tuples(
        stock.stock_changes(entries, counts, Dimension(item_master, "item"))
    )
    with settings(spark, {MAX_BROADCAST_BYTES: "600"}):
        changes = stock.stock_changes(entries, counts, Dimension(item_master, "item"))
    assert "SortMergeJoin" not in plan_of(changes)
    assert sorted_tuples(changes) == expected and len(expected) == 8


def test_rework_cost_uplift_scans_batches_once(spark, monkeypatch):
    lots = spark.range(100).selectExpr(
        "id AS batch_id",
        "id AS cost",
        "IF(id < 5, 'Cannibalized', 'Exhausted') AS status",
    )
    schema = "input_item string, output_item string, input_batch_id long, output_batch_id long"
    units = [("mat", "frame", 1, 4), ("mat", "frame", 4, 9), ("mat", "frame", None, 20)]
    with written_plans(spark, monkeypatch) as plans:
        uplift = rework_cost_uplift(make_df(spark, schema, units), lots)
        uplift.explain()
    assert plans.getvalue().count("Range (0, 100") == 1
    assert sorted_tuples(uplift) == [("mat", "frame", 2, 5, 13, 8, 1, 1)]


@pytest.mark.parametrize("days_apart, most_rows", [(100, 10), (5, 400)])
def test_entries_between_counts_are_aggregated_before_shuffle(
    spark, plan_of, days_apart, most_rows
):
    days = spark.range(300, numPartitions=2).selectExpr(
        "id AS row_no",
        "date_add(DATE'2025-01-01', int(id)) AS count_date",
        "CAST(NULL AS TIMESTAMP_NTZ) AS entered_at",
        "2 AS qty",
    )
    item_expr = "explode(array('mat', 'uncounted')) AS item"
    entries = days.selectExpr(
        item_expr, f"{PURCHASE.step('count_date')} AS step", "qty"
    )
    counts = days.where(f"row_no % {days_apart} = 0").selectExpr("*", "'mat' AS item")
    adjustments = stock.count_adjustments(counts, entries)
    book_quantities = sorted(
        (row.count_date, row.book) for row in adjustments.collect()
    )
    assert [qty for _, qty in book_quantities] == [
        2 * day for day in range(0, 300, days_apart)
    ]
    row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^,)]+)", plan_of(adjustments, "formatted")
    )
    assert max(map(float, row_counts)) <= most_rows


def test_stock_value_rollforward_values_each_entry_once(spark, plan_of):
    movements = (
        (PURCHASE.priority, 5),
        (PRODUCTION.priority, -1),
        (SALES.priority, -2),
    )
    rows = [
        (Step(date(2025, 3, 9), priority).number, Decimal(qty), Decimal(3))
        for priority, qty in movements
    ]
    entries = make_df(
        spark, "step int, qty decimal(18,4), cost decimal(18,4)", rows * 2
    )
    rollforward = stock_value_rollforward(entries)
    (partial_aggregate,) = re.findall(r"partial_sum.*cost#.*", plan_of(rollforward))
    assert partial_aggregate.count("partial_sum") == 1
    assert sorted_tuples(rollforward) == [(date(2025, 3, 1), 0, 30, 12, -6, 12)]


def test_stock_entries_have_one_row_per_run_and_lot(spark):
    tables = example_tables() | {"rework_log": []}
    for lot in tables["purchase_log"]:
        lot["quantity_bought"] *= 100
    tables["production_log"] = [tables["production_log"][0] | {"qty_made": "40"}]
    ledgers = Ledgers(make_sources(spark, tables))
    is_consumption = f"purchase_id IS NOT NULL AND step % 8 = {PRODUCTION.priority}"
    entries = sorted_tuples(
        ledgers.stock_entries.where(is_consumption), "purchase_id", "qty"
    )
    assert {qty for _, qty in entries} == {-40}
    per_unit = sorted_tuples(
        ledgers.movements.where(is_consumption), "purchase_id", "batch_id", "qty"
    )
    assert per_unit == [
        (lot, batch_id, -1) for lot, _ in entries for batch_id in range(1, 41)
    ]
