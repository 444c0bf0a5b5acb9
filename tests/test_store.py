"""Test atomic multi-table publishing and merges in the table store."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lotbook.plans import merges
from lotbook.sources import store as storage
from lotbook.sources.store import Change, TableStore
from lotbook.sources.versions import ConcurrentPublishError
from tests.support import make_df, sorted_tuples


@pytest.fixture
def store(spark, tmp_path):
    return TableStore.open(spark, str(tmp_path))


def reopen_store(store):
    return TableStore.open(store.version.spark, store.version.path)


def test_failed_write_publishes_nothing_and_old_versions_stay_readable(spark, store):
    first_version = store.publish({"a": Change.overwrite(spark.range(2))}, load=1)

    def raise_disk_full():
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        first_version.draft({"a": Change.append(spark.range(5)), "b": raise_disk_full})
    assert reopen_store(store) == first_version

    second_version = first_version.publish({"a": Change(spark.range(7, 8), "id = 0")})
    assert (sorted_tuples(second_version["a"]), second_version.notes) == (
        [(1,), (7,)],
        {"load": 1},
    )
    assert sorted_tuples(first_version["a"]) == [(0,), (1,)]


def test_concurrent_publish_rejects_second_writer(spark, store):
    store.publish({"a": Change.overwrite(spark.range(1))})
    with pytest.raises(ConcurrentPublishError):
        store.publish({"a": Change.overwrite(spark.range(9))})
    assert reopen_store(store)["a"].count() == 1


def test_append_rejects_schema_mismatch(spark, store):
    store = store.publish({"a": Change.append(spark.range(1))})
    with pytest.raises(ValueError, match="struct<id:bigint>"):
        store.publish({"a": Change.append(spark.range(1).toDF("other"))})


def test_upsert_rewrites_only_affected_partitions(spark, store):
    def make_upsert(key, value):
        row_df = make_df(spark, "key int, value int", [(key, value)])
        return Change(
            row_df,
            keys=row_df.select("key"),
            partition_by="string(key IS NULL OR key > 2)",
        )

    for key, value in [(1, 1), (2, 2), (1, 3), (None, 0), (None, 4), (4, 5)]:
        store = store.publish({"a": make_upsert(key, value)})
    after = store.publish({"a": make_upsert(2, 6)})
    assert sorted_tuples(after["a"]) == [(None, 4), (1, 3), (2, 6), (4, 5)]
    unchanged_files = set(store["a"].inputFiles()) & set(after["a"].inputFiles())
    assert sorted_tuples(spark.read.parquet(*unchanged_files)) == [(None, 4), (4, 5)]


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 3)
    for i in range(7):
        store = store.publish({"a": Change.append(spark.range(i, i + 1))})
        assert len(store["a"].inputFiles()) <= 3
    assert sorted_tuples(store["a"]) == [(i,) for i in range(7)]


def test_upsert_updates_only_status_of_existing_lots(spark, store):
    schema = "batch_id long, entered_at timestamp_ntz, status string"
    old_ts = datetime(2025, 1, 1)
    new_ts = datetime(2026, 1, 1)
    initial_df = make_df(
        spark,
        schema,
        [(1, old_ts, "Active"), (2, None, "Active"), (3, old_ts, "Active")],
    )
    updates_df = make_df(
        spark,
        schema,
        [(1, new_ts, "Exhausted"), (2, new_ts, None), (4, new_ts, "Active")],
    )
    file_sets = []
    for lots_df in (initial_df, updates_df, updates_df):
        dated_df = lots_df.selectExpr(
            "*", "make_date(2025, int(batch_id), 1) AS made_date"
        )
        store = merges.upsert_lots(store, {"production_lots": dated_df})
        file_sets.append(set(store["production_lots"].inputFiles()))
    assert sorted_tuples(store["production_lots"].drop("made_date")) == [
        (1, old_ts, "Exhausted"),
        (2, None, None),
        (3, old_ts, "Active"),
        (4, new_ts, "Active"),
    ]
    assert sorted_tuples(
        spark.read.parquet(*file_sets[0] & file_sets[1]), "batch_id"
    ) == [(3,)]
    assert file_sets[1] == file_sets[2]


def test_stock_delta_merge_does_not_rewrite_unaffected_partitions(spark, store):
    def make_deltas_df(*rows):
        schema = "run_id long, purchase_id long, qty decimal(18,4), item string, batch_id long"
        deltas = [
            (run_id, purchase_id, Decimal(qty), "tape")
            for run_id, purchase_id, qty in rows
        ]
        return make_df(spark, f"{schema}, cost decimal(18,4)", deltas)

    before = merges.merge_stock_deltas(
        store, "a", make_deltas_df((1, 1, 0), (1, 2, 5), (900, 3, 5))
    )
    after = merges.merge_stock_deltas(
        before, "b", make_deltas_df((901, 3, -2), (901, 4, 1))
    )
    assert sorted_tuples(after["stock"], "purchase_id", "qty") == [
        (1, 0),
        (2, 5),
        (3, 3),
        (4, 1),
    ]
    new_files = set(after["stock"].inputFiles()) - set(before["stock"].inputFiles())
    assert sorted_tuples(spark.read.parquet(*new_files), "purchase_id") == [(3,), (4,)]


def test_backfill_rewrites_only_dates_with_new_rows_and_is_idempotent(spark, store):
    rows = [(1, date(2025, 5, 1)), (2, date(2025, 5, 2)), (3, date(2025, 5, 2))]
    events_df = make_df(spark, "row_no long, sales_date date", rows)
    before, _ = merges.backfill_events(store, events_df.where("row_no < 3"))
    after, rewritten_dates = merges.backfill_events(before, events_df)
    assert (sorted_tuples(after["event_ledger"]), rewritten_dates) == (
        rows,
        [date(2025, 5, 2)],
    )
    new_files = set(after["event_ledger"].inputFiles()) - set(
        before["event_ledger"].inputFiles()
    )
    assert sorted_tuples(spark.read.parquet(*new_files)) == rows[1:]
    assert merges.backfill_events(after, events_df) == (after, [])
