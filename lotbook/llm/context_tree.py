"""Context-tree weighting over bytes, with the tree stored as one Spark table per depth.

A byte is coded as eight binary decisions, each conditioned on the preceding bits. Every decision
has a context tree over the preceding bytes, whose nodes count zeros and ones. A node's weighted
probability is the mean of its Krichevsky-Trofimov (KT) estimate and the product over its children,
which mixes all context depths. See Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting
Method: Basic Properties", IEEE Transactions on Information Theory 41(3), 1995.

An n-gram is packed into one integer: the current byte in the lowest eight bits, and the context
bytes above it, most recent first. A node uses the same layout, but replaces the current byte with
a leading 1 followed by the bit prefix coded so far. No node has more than 256 children, so the
joins and aggregations here cannot be skewed.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lotbook.llm.staging import stage_table
from lotbook.operators.skew import without_broadcast

MAX_DEPTH = 6


def code_lengths(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Compute the code length of each n-gram's last byte given ``depth`` bytes of context.

    ``ngram_counts`` has one row per ``key`` with its training count ``n``, which may be 0. The
    result has the columns ``key`` and ``bits``. Scoring uses the fully trained tree, which does
    not adapt to the text being scored.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    decisions = ngram_counts.selectExpr(
        "key", "n", "explode(sequence(0, 7)) AS decided"
    ).selectExpr(
        "key",
        "n",
        "(key & ~255L) | shiftright(256 | (key & 255), 8 - decided) AS node",
        "getbit(key, 7 - decided) AS bit",
    )
    predictions = _mix_predictions(_compute_node_weights(decisions, depth))
    return (
        decisions.join(without_broadcast(predictions), "node")
        .groupBy("key")
        .agg(expr("-sum(log2(IF(bit = 1, p_one, 1 - p_one))) AS bits"))
    )


def _log_gamma(x: str) -> str:
    """Return SQL for log-gamma(x), x >= 1/2, via Stirling's series at x + 8 (accurate to 1e-11)."""
    z = f"({x} + 8D)"
    z_sq = f"({z} * {z})"
    series = (
        f"(1 / 12D - (1 / 360D - (1 / 1260D - 1 / 1680D / {z_sq}) / {z_sq}) / {z_sq})"
    )
    rising_factorial = " * ".join(f"({x} + {i}D)" for i in range(8))
    constant = math.log(2 * math.pi) / 2
    return f"(({z} - 0.5D) * ln({z}) - {z} + {constant!r}D + {series} / {z} - ln({rising_factorial}))"


_LOG_ESTIMATE = (
    f"{_log_gamma('zeros + 0.5D')} + {_log_gamma('ones + 0.5D')}"
    f" - {_log_gamma('zeros + ones + 1D')} - ln(pi())"
)


def _ancestor(depth: int) -> str:
    """Return SQL for the ancestor of ``node`` with ``depth`` bytes of context."""
    return f"node & {(1 << 8 * (depth + 1)) - 1}L"


def _compute_node_weights(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Compute node counts, ``log_weighted`` probability and ``own_share`` per depth, root first.

    ``own_share`` is the fraction of the weighted probability contributed by the node's own KT
    estimate rather than by its children.
    """
    leaves = decisions.groupBy("node").agg(
        expr("sum(n * (1 - bit)) AS zeros"), expr("sum(n * bit) AS ones")
    )
    staged_leaves = stage_table(leaves, "contexts").rows
    levels = [
        staged_leaves.selectExpr(
            "*", f"{_LOG_ESTIMATE} AS log_weighted", "1D AS own_share"
        )
    ]
    for parent_depth in reversed(range(depth)):
        nodes = (
            levels[0]
            .groupBy(expr(f"{_ancestor(parent_depth)} AS node"))
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("log_weighted").alias("below"),
            )
        )
        weighted_nodes = nodes.selectExpr("*", f"{_LOG_ESTIMATE} AS own").selectExpr(
            "node",
            "zeros",
            "ones",
            "greatest(own, below) + log1p(exp(-abs(own - below))) - ln(2) AS log_weighted",
            "1 / (1 + exp(below - own)) AS own_share",
        )
        levels.insert(0, stage_table(weighted_nodes, "contexts").rows)
    return levels


def _mix_predictions(levels: list[DataFrame]) -> DataFrame:
    """Compute ``p_one``, the probability that the next bit is 1, for each leaf ``node``.

    From root to leaf, each node's estimate is weighted by ``own_share`` times the weight remaining
    after its ancestors.
    """
    kt_estimate = "(ones + 0.5D) / (zeros + ones + 1D)"
    mixture = levels[0].selectExpr(
        "node", f"own_share * {kt_estimate} AS p_one", "1 - own_share AS rest"
    )
    for parent_depth, level in enumerate(levels[1:]):
        children = level.withColumn("parent", expr(_ancestor(parent_depth)))
        parents = without_broadcast(mixture.withColumnRenamed("node", "parent"))
        mixture = children.join(parents, "parent").selectExpr(
            "node",
            f"p_one + rest * own_share * {kt_estimate} AS p_one",
            "rest * (1 - own_share) AS rest",
        )
    return mixture.select("node", "p_one")
