"""Score document quality with a sparse ensemble of interpretable rules over text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from lotbook.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from lotbook.llm.staging import filter_by_ids, stage_table
from lotbook.llm.text_statistics import STATISTICS, text_statistics


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_sample_rows: int = 30_000,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a binary quality classifier on ``docs`` and ``labels`` (doc_id, quality).

    Training uses at most ``max_sample_rows`` labelled documents, sampled by a hash of their id.
    Labels other than 0 or 1, and labels with a null or unknown id, are ignored. Duplicate labels
    count once. Unless both classes are present, the model predicts the smoothed positive rate for
    every text (0.5 if there are no labels). A higher lasso ``penalty`` yields fewer rules.
    """
    valid_labels = (
        labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    matched = stage_table(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled"
    )
    sampled = matched.rows.where(
        f"pmod(xxhash64(doc_id), {max(matched.count, 1)}) < {max_sample_rows}"
    )
    sampled = stage_table(sampled, "sample")
    train = (
        text_statistics(filter_by_ids(docs, sampled))
        .join(sampled.side(), "doc_id")
        .orderBy(xxhash64("doc_id"), "quality", *STATISTICS)
        .limit(max_sample_rows)
        .toArrow()
    )
    features = {name: train[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(
        features, train["quality"].to_numpy(), n_trees, max_depth, penalty
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id``, the text statistics and ``score``, the probability that quality is 1.

    The score depends only on the full text, with null treated as empty. Returns one row per input
    row, including duplicates.
    """
    return text_statistics(docs).withColumn("score", model.probability())
