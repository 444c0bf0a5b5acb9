"""Stage intermediate tables in shared storage and choose join strategies from their row counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, expr

from lotbook.llm import bloom
from lotbook.operators.skew import salted_join
from lotbook.runtime import max_group_rows, releasing_shuffles, scratch_folder

MAX_BROADCAST_ROWS = "spark.lotbook.llm.maxBroadcastRows"

_SAMPLED_PER_TASK = 1000


@dataclass(frozen=True)
class Staged:
    """A DataFrame backed by a staged table. ``count`` is a measured upper bound on its rows."""

    rows: DataFrame
    count: int
    total: int = 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast a few fixed-width columns."""
        return self.count <= int(
            self.rows.sparkSession.conf.get(MAX_BROADCAST_ROWS, "500000")
        )

    def side(self, *columns: str) -> DataFrame:
        """Select ``columns`` (fixed-width SQL expressions) for a join, broadcasting if small."""
        df = self.rows.selectExpr(*columns) if columns else self.rows
        return broadcast(df) if self.is_small else df

    def attach_to(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts``, which may have skewed join keys, to this narrow table.

        Uses a broadcast join if this table is small, otherwise a shuffle join with hot keys salted.
        """
        if self.is_small:
            return facts.join(self.side(), list(keys), how)
        return skew_join(facts, self.rows, keys, how)


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``salted_join`` over all rows, detecting hot keys from a sample of ``facts``."""
    max_rows = max_group_rows(facts.sparkSession)
    fraction = min(1.0, _SAMPLED_PER_TASK / max_rows)
    n_tasks = ceil(F.count("*") / (fraction * max_rows)).alias("tasks")
    hot_keys = (
        facts.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(n_tasks)
        .where("tasks > 1")
    )
    return salted_join(facts, lookup, keys, how, hot_keys)


def stage_table(df: DataFrame, label: str, sum_expr: str = "0") -> Staged:
    """Materialize ``df`` as a new Parquet table that survives executor loss.

    Generated ids are stable once written. The SQL expression ``sum_expr`` is summed during the
    write and exposed as ``total``.
    """
    spark = df.sparkSession
    observation = Observation()
    path = scratch_folder(spark, label)
    metrics = F.count("*").alias("count"), expr(
        f"coalesce(sum({sum_expr}), 0) AS total"
    )
    with releasing_shuffles(spark):
        df.observe(observation, *metrics).write.parquet(path)
    return Staged(spark.read.schema(df.schema).parquet(path), **observation.get)


def filter_by_ids(docs: DataFrame, ids: Staged) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``, using null-safe equality."""
    return _join_on_doc_id(
        docs if ids.is_small else _split_by_bloom_filter(docs, ids)[0], ids, "left_semi"
    )


def exclude_ids(docs: DataFrame, ids: Staged) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids``, using null-safe equality."""
    if ids.is_small:
        return _join_on_doc_id(docs, ids, "left_anti")
    candidates, unmatched = _split_by_bloom_filter(docs, ids)
    return unmatched.union(_join_on_doc_id(candidates, ids, "left_anti"))


def _split_by_bloom_filter(docs: DataFrame, ids: Staged) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches and definite non-matches with a Bloom filter of ``ids``.

    This avoids shuffling most documents when ``ids`` is too large to broadcast.
    """
    n_words = min(bloom.optimal_num_words(ids.count), bloom.MAX_WORDS)
    words = ids.rows.selectExpr(
        f"{bloom.word_index('doc_id', n_words)} AS word",
        f"{bloom.bit_mask('doc_id')} AS bits",
    )
    staged_filter = stage_table(bloom.fold_filter(words, n_words), "bloom").rows
    return bloom.BloomFilter(staged_filter, n_words).split(docs, "doc_id")


def _join_on_doc_id(docs: DataFrame, ids: Staged, how: str) -> DataFrame:
    ids_df = ids.side("doc_id").alias("listed")
    return docs.alias("docs").join(ids_df, expr("docs.doc_id <=> listed.doc_id"), how)
