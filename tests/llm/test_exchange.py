"""Test that packed shuffles co-locate the entries of rare keys and spread hot keys across slots."""

from pyspark.sql.functions import count

from lotbook.llm.exchange import Exchange, SlotEntries, packed_schema
from lotbook.llm.shards import map_groups, map_shards

N_TASKS, ROWS_PER_TASK = 16, 100


def collect_exchanged_entries(spark, key_expr):
    """Shuffle a range of rows by the SQL ``key_expr`` and collect entry counts per slot and key."""
    n_rows = N_TASKS * ROWS_PER_TASK
    keys_df = spark.range(n_rows, numPartitions=N_TASKS).selectExpr(
        f"bigint({key_expr}) AS key"
    )

    def pack_shard(shard):
        return Exchange(n_rows).pack_meeting(shard["key"].to_numpy(), {})

    def unpack_slot(rows):
        slot_entries = SlotEntries(rows)
        slots = [rows["slot"][0].as_py()] * len(slot_entries.crowd)
        return {
            "slot": slots,
            "key": slot_entries.entries["key"],
            "in_crowd": slot_entries.crowd > 0,
        }

    packed_df = map_shards(
        keys_df, pack_shard, packed_schema(key="long", crowd="float")
    )
    unpacked_df = map_groups(
        packed_df, ["slot"], unpack_slot, "slot long, key long, in_crowd boolean"
    )
    return unpacked_df.groupBy(unpacked_df.columns).agg(count("*").alias("n")).collect()


def test_rare_key_entries_are_colocated_in_one_slot(spark):
    actual = sorted(
        (row.key, row.in_crowd, row.n)
        for row in collect_exchanged_entries(spark, "id % 100")
    )
    assert actual == [(key, False, N_TASKS) for key in range(100)]


def test_hot_key_is_spread_across_slots_when_tasks_have_identical_keys(spark):
    slot_sizes = [row.n for row in collect_exchanged_entries(spark, "7")]
    assert sum(slot_sizes) == N_TASKS * ROWS_PER_TASK
    assert max(slot_sizes) <= 3 * ROWS_PER_TASK


def test_single_entry_is_flagged_when_key_is_hot_in_another_task(spark):
    actual = collect_exchanged_entries(spark, f"IF(id <= {ROWS_PER_TASK}, 7, id)")
    assert all(row.in_crowd == (row.key == 7) for row in actual)
    assert sum(row.n for row in actual if row.in_crowd) == ROWS_PER_TASK + 1
