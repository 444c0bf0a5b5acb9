"""Tests for physical plan properties that matter at scale but are invisible in small results."""

import re

import pytest

from lotbook import Ledgers
from lotbook.queries import analysis, ledgers, sheets, stock
from lotbook.reports.replenishment import buildable_units
from lotbook.runtime import CHECKPOINT_DIR, scratch_folder, stage
from tests.example import example_tables
from tests.support import LARGE_SCALE_CONF, make_df, settings, write_tables

QUERIES = (
    ledgers.event_sales_ledger,
    stock.inventory_snapshots,
    analysis.item_abc_classes,
    analysis.purchase_price_outliers,
    sheets.detect_late_data,
)


@pytest.fixture
def plans_of(spark, monkeypatch, capsys):
    """Return a function that runs a query and captures the plans of its result and checkpoints."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def capture_plans(query, source_dir):
        query(spark, source_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return capture_plans


@pytest.mark.parametrize("query", QUERIES)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(plans_of, sample_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", plans_of(query, sample_dir)
    )


def test_split_groups_use_equi_joins_and_costing_prunes_unused_columns(
    spark, plans_of, messy_dir
):
    with settings(spark, LARGE_SCALE_CONF):
        plans = plans_of(ledgers.purchase_lot_movements, messy_dir)
    assert "served_from" in plans and not re.search("Cartesian|NestedLoop", plans)
    columns_read = " ".join(re.findall("ReadSchema: .*", plans))
    assert "other_cells" in columns_read
    assert "event_notes" not in columns_read and "email_address" not in columns_read


def test_component_shared_by_all_products_is_salted(spark, plans_of, tmp_path):
    tables = example_tables()
    tables["item_master"] += [
        tables["item_master"][4] | {"item": f"card{n}"} for n in range(40)
    ]
    source_dir = write_tables(tmp_path, tables)
    source_ledgers = Ledgers.from_parquet(spark, source_dir)
    on_hand = make_df(spark, "item string, qty long", [("SLEEVE", 6), ("FOX-CSto", 9)])
    with settings(spark, LARGE_SCALE_CONF):
        units = buildable_units(
            source_ledgers.items.rows, source_ledgers.recipes, on_hand
        )
        assert re.search(
            r"keys \[2\]: \[component#\d+, _salt",
            plans_of(lambda *_: units, source_dir),
        )
        assert (
            units.where("buildable = 6 AND limiting_component = 'SLEEVE'").count() == 41
        )


def test_staged_data_and_scratch_output_use_shared_checkpoint_dir(spark):
    lineage = stage(spark.range(5)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder(spark, "test").startswith(checkpoint_dir)
