"""Tests for the quality classifier: held-out accuracy, text statistics and model fitting."""

import numpy as np
import pytest

from lotbook.llm import queries
from lotbook.llm.quality import fit_quality, score_quality
from lotbook.llm.rule_ensemble import fit_rule_ensemble, lasso_logistic
from lotbook.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table, with_edge_case_ids

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_meets_per_class_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    positive_rates = (
        held_out_df.groupBy("quality").avg("predicted").orderBy("quality").collect()
    )
    assert positive_rates[0][1] <= 0.15 and positive_rates[1][1] >= 0.98


def test_text_statistics_match_hand_computed_values(spark):
    null_stats, stats = sorted(
        text_statistics(make_documents(spark, [None, "Go go home.\n#1\n#1"])).collect()
    )
    assert set(null_stats[1:]) == {0}
    assert stats.asDict() == pytest.approx(
        {"doc_id": 1, "n_bytes": 17, "n_words": 5, "n_lines": 3}
        | {"upper_share": 1 / 17, "digit_share": 2 / 17, "punctuation_share": 1 / 17}
        | {"symbol_share": 2 / 17, "space_share": 4 / 17, "non_ascii_share": 0}
        | {
            "bytes_per_word": 13 / 5,
            "short_word_share": 4 / 5,
            "distinct_word_share": 3 / 5,
        }
        | {"top_word_share": 2 / 5, "stutter_share": 2 / 5, "bytes_per_line": 5}
        | {"distinct_line_share": 2 / 3, "sentence_line_share": 1 / 3}
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    design = rng.random((12, 800)) < 0.4
    design[0] = True
    labels = (rng.random(800) < 0.15 + 0.6 * design[1] * ~design[2]).astype(int)
    weights = lasso_logistic(design, labels, 0.02)
    gradient = design @ (1 / (1 + np.exp(-weights @ design)) - labels) / 800
    active_set = np.flatnonzero(weights[1:]) + 1
    assert active_set.tolist() == [1, 2] and gradient[0] == pytest.approx(0, abs=1e-4)
    assert gradient[active_set] == pytest.approx(
        -0.02 * np.sign(weights[active_set]), abs=1e-4
    )
    assert np.abs(gradient).max() <= 0.0201


def test_sparse_rule_ensemble_learns_conjunction_and_compiles_to_column(spark):
    x, y, z = np.random.default_rng(2).random((3, 2000))
    labels = ((x > 0.3) & (y <= 0.6)).astype(int)
    model = fit_rule_ensemble({"x": x, "y": y, "z": z}, labels, 20, 2, 0.005)
    assert 0 < len(model.weights) <= 10
    points_df = spark.createDataFrame(
        [(0.9, 0.1, 0.5), (0.1, 0.1, 0.5), (0.9, 0.9, 0.5)], list("xyz")
    )
    positive_score, *negative_scores = (
        p for (p,) in points_df.select(model.probability()).collect()
    )
    assert positive_score > 0.9 and max(negative_scores) < 0.1


def test_handles_edge_case_texts_and_labels(spark):
    rows = with_edge_case_ids(
        [*(["Plain words make a sentence.", "$$$ ### $$$"] * 10), *EDGE_CASE_TEXTS]
    )
    rows.append((99, "A very long text. " * 50_000))
    labels = [(n, 1 - n % 2) for n in range(20)]
    labels += [(0, 1), (20, None), (None, 0), (777, 0), (21, 5)]
    docs_df = table(spark, rows)
    model = fit_quality(docs_df, table(spark, labels, LABELS_SCHEMA))
    scored = score_quality(docs_df, model).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert (
        all(0 < row.score < 1 for row in scored)
        and scored[20].score == scored[21].score
    )
    assert scored[0].score > 0.9 > 0.1 > scored[1].score
    assert (
        fit_quality(
            docs_df, table(spark, labels, LABELS_SCHEMA), max_sample_rows=1
        ).weights
        == {}
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality(make_documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert score_quality(make_documents(spark, ["a"]), model).first().score == 0.5
    empty_df = score_quality(make_documents(spark, []), model)
    assert empty_df.isEmpty() and empty_df.columns == ["doc_id", *STATISTICS, "score"]
