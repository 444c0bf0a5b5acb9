"""Data skew detection and skew-aware dimension joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from lotbook.runtime import (
    max_broadcast_bytes,
    max_group_rows,
    stage,
    stage_with_metric,
)

# Fraction of the broadcast threshold allowed for key sets. A posting joins them in up to a dozen
# jobs, and for each the driver builds a hash table several times the size of these narrow rows.
_KEYS_SIZE_RATIO = 1 / 64

# A dimension within this fraction of the threshold is cheap enough to broadcast in any join.
_TINY_SIZE_RATIO = 1 / 8

_SAMPLES_PER_TASK = 1000


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], count_expr: str = "count(*)"
) -> DataFrame:
    """Return keys that exceed the per-task row limit, with the number of ``tasks`` each needs.

    Each result row represents more than ``max_group_rows`` input rows, so even a trillion rows
    yield at most 250,000 keys by default, making the result safe to broadcast. ``count_expr`` is
    the aggregate that counts a key's rows; override it when one input row represents several.
    """
    row_limit = max_group_rows(rows.sparkSession)
    task_count = expr(f"({count_expr} - 1) DIV {row_limit} + 1 AS tasks")
    return rows.groupBy(*keys).agg(task_count).where("tasks > 1")


def has_skewed_keys(
    rows: DataFrame, keys: Sequence[str], upper_bound: int | None = None
) -> bool:
    """Return whether any key exceeds the per-task row limit.

    ``upper_bound`` is a known maximum row count per key. Counting is skipped if it fits the limit.
    """
    if upper_bound is not None and upper_bound <= max_group_rows(rows.sparkSession):
        return False
    return not find_skewed_keys(rows, keys).isEmpty()


def is_sample_balanced(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate by sampling whether all keys fit the per-task row limit. For plan selection only."""
    row_limit = max_group_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / row_limit)
    counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return counts.where(col("count") > fraction * row_limit).isEmpty()


def without_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``rows`` so that neither side of the join is broadcast.

    Spark would otherwise estimate size from the compressed files, ignoring exploded rows.
    """
    return rows.hint("merge")


def _stage_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage the rows and return them with their JSON-serialized size in bytes."""
    return stage_with_metric(rows, "sum(octet_length(to_json(struct(*))))")


def stage_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate and materialize ``keys``, adding a broadcast hint if the result is small."""
    staged, size_bytes = _stage_with_size(keys.distinct())
    is_small = size_bytes <= _KEYS_SIZE_RATIO * max_broadcast_bytes(keys.sparkSession)
    return broadcast(staged) if is_small else without_broadcast(staged)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each skewed key's facts across as many tasks as needed.

    The ``lookup`` rows of a skewed key are replicated for each salt, so ``how`` must not preserve
    unmatched lookup rows. Pass ``skewed_keys``, in the output schema of ``find_skewed_keys``, to
    skip counting the facts.
    """
    skewed_keys = stage(
        find_skewed_keys(facts, keys)
        if skewed_keys is None
        else skewed_keys.select(*keys, "tasks")
    )
    if skewed_keys.isEmpty():
        return facts.join(lookup, list(keys), how)
    skewed_keys = broadcast(
        skewed_keys.toDF(*(f"_busy_{key}" for key in keys), "_salts")
    )
    matches_skewed_key = expr(" AND ".join(f"{key} <=> _busy_{key}" for key in keys))

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        joined = rows.join(skewed_keys, matches_skewed_key, "left")
        return joined.selectExpr("*", f"{salt_expr} AS _salt").drop(
            *skewed_keys.columns
        )

    salted_facts = add_salt(facts, "pmod(xxhash64(*), coalesce(_salts, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


class Dimension:
    """A dimension table with one row per key, used to enrich fact rows.

    The table is materialized and measured once. Small dimensions are broadcast. Large ones use
    a shuffle join, with each skewed key's fact rows salted across as many tasks as needed.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self.rows, size_bytes = _stage_with_size(rows)
        broadcast_threshold = max_broadcast_bytes(rows.sparkSession)
        self.is_small = size_bytes <= broadcast_threshold
        self.is_tiny = size_bytes <= _TINY_SIZE_RATIO * broadcast_threshold

    def attach(
        self,
        facts: DataFrame,
        *attributes: str,
        on: str | None = None,
        few: bool = False,
    ) -> DataFrame:
        """Left join ``attributes`` (SQL over the dimension) to ``facts``; unmatched keys get nulls.

        ``on`` names the join key in ``facts`` if it differs from the dimension's. Set ``few`` when
        ``facts`` is small relative to the dimension, which is then only worth broadcasting if tiny.
        """
        join_key = on or self.key
        lookup = self.rows.selectExpr(f"{self.key} AS {join_key}", *attributes)
        if self.is_tiny or (self.is_small and not few):
            return facts.join(broadcast(lookup), join_key, "left")
        return salted_join(facts, without_broadcast(lookup), [join_key], "left")

    def attach_to_totals(self, totals: DataFrame, *attributes: str) -> DataFrame:
        """Like ``attach``, for input with one row per key, which is small and cannot be skewed."""
        lookup = self.rows.selectExpr(self.key, *attributes)
        lookup = broadcast(lookup) if self.is_tiny else without_broadcast(lookup)
        return totals.join(lookup, self.key, "left")
