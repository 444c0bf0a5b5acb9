"""Tests that row numbering, running totals and lookups are independent of partitioning."""

import random
from collections import Counter

import pytest

from lotbook.operators.ordering import (
    OrderedGroups,
    explode_range,
    number_rows,
    top_row_per_key,
)
from lotbook.operators.skew import Dimension
from tests.support import LARGE_SCALE_CONF, make_df, settings, sorted_tuples

PARAMETRIZE_SCALE = pytest.mark.parametrize(
    "size", [{}, LARGE_SCALE_CONF], ids=["small", "huge"]
)


def skewed_rows():
    rng = random.Random(5)
    keys = rng.choices(["hot", "a", "b", "z"], [6, 1, 1, 1], k=200)
    seq_numbers = rng.sample(range(999), 200)
    return [(key, seq, rng.randint(-5, 9)) for key, seq in zip(keys, seq_numbers)]


@PARAMETRIZE_SCALE
def test_rows_are_numbered_in_order_without_gaps(spark, size):
    rows = skewed_rows()
    with settings(spark, size):
        df = make_df(spark, "key string, seq long, value long", rows).repartition(5)
        numbered = sorted_tuples(number_rows(df, ["key", "-seq"], "id", after=2**40))
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1]))
    assert numbered == [
        (number, *row) for number, row in enumerate(sorted_rows, 2**40 + 1)
    ]


@PARAMETRIZE_SCALE
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sum_and_max_cover_all_preceding_rows(spark, size, keys):
    rows = skewed_rows()
    with settings(spark, size):
        df = make_df(spark, "key string, seq long, value long", rows)
        groups = OrderedGroups(df, keys, ["seq"])
        actual = sorted_tuples(
            groups.add_sums(total="value").add_peaks(peak="total + value").rows
        )
    expected, totals, peaks = [], Counter(), Counter()
    for key, seq, value in sorted(rows, key=lambda row: row[1]):
        group = key if keys else None
        expected.append((key, seq, value, totals[group], peaks[group]))
        totals[group] += value
        peaks[group] = max(peaks[group], totals[group])
    assert actual == sorted(expected)


def test_explode_range_handles_empty_and_large_ranges(spark):
    orders = make_df(spark, "n long", [(0,), (-2,), (None,), (1,), (150_000,)])
    units = explode_range(orders, "1", "n", "unit").groupBy("n").sum("unit")
    assert sorted_tuples(units) == [(1, 1), (150_000, 150_000 * 150_001 // 2)]


def test_top_row_per_key_preserves_nulls(spark):
    df = make_df(
        spark, "key string, rank long, note string", [("a", 1, "old"), ("a", 2, None)]
    )
    assert sorted_tuples(top_row_per_key(df, ["key"], "rank")) == [("a", 2, None)]


@PARAMETRIZE_SCALE
def test_dimension_lookup_returns_each_fact_row_once(spark, size):
    rows = skewed_rows() + [(None, seq, 0) for seq in range(1000, 1030)]
    labels = {"hot": "H", "a": "A", "unused": "U"}
    with settings(spark, size):
        dimension = Dimension(
            make_df(spark, "code string, label string", labels.items()), "code"
        )
        facts = make_df(spark, "key string, seq long, value long", rows)
        actual = sorted_tuples(
            dimension.attach(facts, "label", on="key"), "seq", "key", "label"
        )
    assert actual == sorted((seq, key, labels.get(key)) for key, seq, _ in rows)


def test_large_dimension_join_spreads_hot_key_across_partitions(spark):
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        dimension = Dimension(
            make_df(spark, "key string, label string", [("hot", "H")]), "key"
        )
        facts = spark.range(3000).selectExpr(
            "IF(id < 2900, 'hot', string(id)) AS key", "id"
        )
        row_counts = Counter(
            sorted_tuples(
                dimension.attach(facts, "label"), "spark_partition_id()", "label"
            )
        )
    assert max(row_counts.values()) < 1500
