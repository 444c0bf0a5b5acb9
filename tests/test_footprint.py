"""Tests for job resource usage: disk footprint, shuffles and data sent through the driver."""

import re
import time
from datetime import date
from functools import partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotbook.operators import stock
from lotbook.operators.ordering import OrderedGroups
from lotbook.operators.skew import Dimension, stage_keys
from lotbook.plans.posting import build_books
from lotbook.plans.year_end import carry_forward_books
from lotbook.reports.costs import batch_cost_breakdown
from lotbook.runtime import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    releasing_shuffles,
    stage,
)
from lotbook.sources.csv_sheets import csv_sources, ingest_exports
from lotbook.sources.store import Change, TableStore, filter_by_keys
from lotbook.sources.tables import Sources
from tests.example import example_tables
from tests.support import (
    assert_books_match,
    make_df,
    settings,
    make_sources,
    sorted_tuples,
    written_plans,
)


def shuffle_files(spark) -> set[Path]:
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = (Path(local_dir.getPath()) for local_dir in block_manager.localDirs())
    return {
        file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*.data")
    }


def test_shuffle_files_are_removed_after_checkpoint_or_write(spark, tmp_path):
    existing_files = shuffle_files(spark)
    counts_df = spark.range(100).selectExpr("id % 2 AS key").groupBy("key").count()
    staged_df = stage(counts_df)
    store = TableStore.open(spark, str(tmp_path)).publish(
        {"counts": Change.overwrite(counts_df)}
    )
    deadline = time.monotonic() + 10
    while shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - existing_files
    assert (
        sorted_tuples(staged_df)
        == sorted_tuples(store["counts"])
        == sorted_tuples(counts_df)
        == [(0, 50), (1, 50)]
    )


def test_overlapping_jobs_restore_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    jobs = [releasing_shuffles(spark), releasing_shuffles(spark)]
    conf_values = []
    for job in jobs:
        job.__enter__()
    for job in jobs:
        job.__exit__(None, None, None)
        conf_values.append(spark.conf.get(conf_key))
    assert conf_values == ["true", "false"]


@pytest.mark.parametrize("count, is_broadcast", [(100, True), (300_000, False)])
def test_only_small_key_sets_are_broadcast(spark, capsys, count, is_broadcast):
    keys = stage_keys(spark.range(count).toDF("purchase_id"))
    filtered_df = filter_by_keys(spark.range(400_000).toDF("purchase_id"), keys)
    filtered_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert filtered_df.count() == count


def test_year_end_close_does_not_broadcast_lots_or_batches_of_unknown_size(
    spark, tmp_path, monkeypatch
):
    books = build_books(make_sources(spark, example_tables()), str(tmp_path / "old"))
    with settings(spark, {MAX_BROADCAST_BYTES: "0"}), written_plans(
        spark, monkeypatch
    ) as plans:
        carry_forward_books(books, date(2025, 1, 3), str(tmp_path / "new"))
    join_strategies = re.findall(r"(\w+Join) \[(?:batch|purchase)_id", plans.getvalue())
    assert set(join_strategies) == {"SortMergeJoin"}


def test_posting_removes_only_its_own_checkpoints(spark, tmp_path):
    base_sources = make_sources(spark, example_tables())
    unrelated_df = stage(spark.range(3))
    sources = Sources(
        spark,
        lambda t: stage(base_sources[t]) if t == "purchase_log" else base_sources[t],
    )
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    books = build_books(sources, str(tmp_path))
    assert len(set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints) == 1
    assert sorted_tuples(sources["purchase_log"]) == sorted_tuples(
        base_sources["purchase_log"]
    )
    assert unrelated_df.count() == 3
    assert_books_match(books, example_tables())


def test_sheet_row_numbering_uses_only_key_columns(spark, tmp_path, monkeypatch):
    input_columns = set()

    def spy_ordered_groups(df, *args):
        input_columns.update(df.columns)
        return OrderedGroups(df, *args)

    monkeypatch.setattr("lotbook.sources.csv_sheets.OrderedGroups", spy_ordered_groups)
    lines = "".join(f",1/3/2025,,{n}\n" for n in range(1, 41))
    header = "Timestamp,Date of Inventory,Inventory Activity,tape\n"
    (tmp_path / "count_sheet.csv").write_text(header + lines)
    sheet_df = csv_sources(spark, str(tmp_path))["count_sheet"]
    assert sorted_tuples(sheet_df, "row_no", "other_cells[0].qty") == [
        (n, str(n)) for n in range(1, 41)
    ]
    assert input_columns == {"sheet", "file_id", "record_no"}


@pytest.fixture
def exports(spark):
    """Return synthetic exports with a duplicate file, a malformed file and two invalid records."""
    counts_csv = "Date of Inventory,tape\n1/2/2025,4\n1/3/2025\n1/4/2025,6"
    files = [
        (1, "count_sheet", counts_csv),
        (2, "count_sheet", counts_csv),
        (3, "count_sheet", counts_csv + '"'),
        (4, "count_sheet", "glue,Date of Inventory\n7,1/5/2025"),
        (5, "purchase_log", "Item,Purchase_ID\ntape,70\nglue,70"),
    ]
    return make_df(spark, "file_id long, sheet string, content string", files)


@pytest.mark.parametrize("allowance", ["0", "1000000"])
def test_records_are_shuffled_without_fields_or_header(
    spark, exports, tmp_path, monkeypatch, allowance
):
    df_class = type(exports)
    monkeypatch.setattr(
        df_class, "explain", partialmethod(df_class.explain, "formatted")
    )
    broadcast_conf = {MAX_BROADCAST_BYTES: allowance}
    with settings(spark, broadcast_conf), written_plans(spark, monkeypatch) as plans:
        store = ingest_exports(exports, str(tmp_path))
    shuffles = re.findall(r"\) Exchange\nInput.*", plans.getvalue())
    shuffled_columns = {
        name
        for line in shuffles
        if "text#" in line
        for name in re.findall(r"(\w+)#", line)
    }
    assert "text" in shuffled_columns and not shuffled_columns & {"fields", "header"}
    cells = sorted_tuples(
        store["count_sheet"], "row_no", "other_cells[0].item", "other_cells[0].qty"
    )
    assert cells == [(1, "tape", "4"), (2, "tape", "6"), (3, "glue", "7")]
    assert sorted_tuples(store["purchase_log"], "purchase_id", "item") == [(70, "tape")]


def test_rejected_files_are_selected_before_any_shuffle(
    spark, exports, tmp_path, monkeypatch
):
    no_auto_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_auto_broadcast_conf), written_plans(
        spark, monkeypatch
    ) as plans:
        store = ingest_exports(exports, str(tmp_path))
    scan_subplan = re.search(
        r"content#\d+ AS text.*?Scan", plans.getvalue(), re.DOTALL
    )[0]
    assert "LeftSemi" in scan_subplan.rpartition("Exchange")[2]
    contents = dict(sorted_tuples(exports, "file_id", "content"))
    assert sorted_tuples(
        store["rejects"], "file_id", "record_no", "outcome", "text"
    ) == [
        (1, 2, "too_short", "1/3/2025"),
        (2, 0, "repeated_file", contents[2]),
        (3, 0, "broken_quoting", contents[3]),
        (5, 2, "repeated_id", "glue,70"),
    ]


def test_stored_tables_use_zstd_compression(spark, tmp_path):
    TableStore.open(spark, str(tmp_path)).publish(
        {"ids": Change.overwrite(spark.range(1000))}
    )
    footers = (pq.read_metadata(file) for file in tmp_path.rglob("part-*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_few_large_partitions_are_written_without_shuffle(spark, tmp_path, monkeypatch):
    change = Change(spark.range(100), partition_by="string(id % 2)", is_spread=True)
    with written_plans(spark, monkeypatch) as plans:
        store = TableStore.open(spark, str(tmp_path)).publish({"ids": change})
    assert "Range" in plans.getvalue() and "Exchange" not in plans.getvalue()
    assert sorted_tuples(store.where("ids", "part = '1'")) == [
        (n,) for n in range(1, 100, 2)
    ]


@pytest.mark.parametrize("limit, shuffles", [("100", 1), ("10", 2)])
def test_inventory_history_shuffles_once_unless_skewed_by_lot(
    spark, capsys, limit, shuffles
):
    changes_df = spark.range(30).selectExpr(
        "int(id % 3) AS step",
        "CAST(NULL AS TIMESTAMP_NTZ) AS entered_at",
        "'mat' AS item",
        "CAST(1 AS DECIMAL(18,4)) AS qty",
        "7L AS purchase_id",
        "bigint(NULL) AS batch_id",
        "CAST(2 AS DECIMAL(18,4)) AS cost",
    )
    steps_df = spark.range(3).selectExpr("int(id) AS step", "id + 1 AS run_id")
    opening_df = stock.opening_stock(make_df(spark, "item string", [("mat",)]))
    with settings(spark, {MAX_GROUP_ROWS: limit}):
        history_df = stock.inventory_history(opening_df, changes_df, steps_df)
    history_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles
    balances = sorted_tuples(history_df, "run_id", "next_run_id", "qty")
    assert balances == [(0, None, 0), (1, 2, 10), (2, 3, 20), (3, None, 30)]


def test_cost_breakdown_does_not_aggregate_by_batch(spark, capsys):
    batch_rows = [(batch_id, "card", 0) for batch_id in (1, 2, 3)]
    consumption_rows = [
        (1, "sleeve", -1, 2),
        (1, "glue", -2, 3),
        (2, "sleeve", -1, 5),
        (2, "glue", -1, None),
    ]
    movements_df = make_df(
        spark, "batch_id long, item string, qty long, cost long", consumption_rows
    )
    breakdown_df = batch_cost_breakdown(
        make_df(spark, "batch_id long, item string, made_step int", batch_rows),
        movements_df.selectExpr("*", "'Consumption' AS move_type"),
        Dimension(
            make_df(spark, "item string, subcategory string", [("sleeve", "Sleeve")]),
            "item",
        ),
    )
    breakdown_df.explain()
    assert "Aggregate(keys=[batch_id" not in capsys.readouterr().out
    assert sorted_tuples(breakdown_df, "units", "sleeve", "frame", "other_cost") == [
        (3, 7, 0, 6)
    ]
