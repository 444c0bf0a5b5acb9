"""Tests for language identification: held-out accuracy and parity with a naive Bayes reference."""

import math
import re
from collections import Counter

import pytest

from lotbook.llm import queries
from lotbook.llm.language import drop_unidentified, fit_languages, identify_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table, with_edge_case_ids

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (1, "The thing with the other weather", "en"),
    (2, "these are their three things", "en"),
    (3, "Schöne Grüße, über die Straße", "de"),
    (4, "zzz qqq", None),
    (5, None, "de"),
]


def ngrams(text):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())]
    return [
        w[i : i + n] for w in padded for n in range(1, 5) for i in range(len(w) - n + 1)
    ]


def test_held_out_accuracy_meets_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out_df = (
        queries.language_id(spark, data_dir).join(labels_df, "doc_id").where("held_out")
    )
    assert (
        held_out_df.selectExpr("avg(CAST(lang_pred = lang AS INT))").first()[0] >= 0.98
    )


def test_scores_match_naive_bayes_posteriors(spark):
    counts = {lang: Counter() for lang in ("de", "en")}
    for _, text, lang in TRAINING_ROWS:
        counts.get(lang, Counter()).update(ngrams(text))
    vocabulary = set(counts["de"]) | set(counts["en"])
    texts = ["die", "ÜBER the", "in 7 e"]
    model = fit_languages(
        table(spark, TRAINING_ROWS, LABELLED_SCHEMA), n_buckets=1 << 20
    )
    for row in identify_languages(make_documents(spark, texts), model).collect():
        likelihoods = {
            lang: math.prod(
                (
                    (lang_counts[gram] + 0.1)
                    / (lang_counts.total() + 0.1 * len(vocabulary))
                )
                ** 0.25
                for gram in ngrams(texts[row.doc_id])
                if gram in vocabulary
            )
            for lang, lang_counts in counts.items()
        }
        assert row.lang_pred == max(likelihoods, key=likelihoods.get)
        assert row.score == pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), rel=1e-5
        )


def test_texts_without_letters_are_undetermined_and_dropped(spark):
    model = fit_languages(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    rows = with_edge_case_ids(
        ["the other " * 50_000, "über die Straße", "€ ½ 😀", *EDGE_CASE_TEXTS]
    )
    predictions = identify_languages(table(spark, rows), model).collect()
    for row, (doc_id, text) in zip(predictions, rows, strict=True):
        assert row.doc_id == doc_id and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))

    docs_df = table(spark, rows[:5])
    assert sorted(
        row.doc_id for row in drop_unidentified(docs_df, model).collect()
    ) == [0, 1]
    german_df = drop_unidentified(docs_df, model, wanted=["de"])
    assert german_df.columns == docs_df.columns and [
        row.doc_id for row in german_df.collect()
    ] == [1]


def test_breaks_ties_alphabetically_by_language(spark):
    model = fit_languages(
        table(spark, [(1, "same", "nl"), (2, "same", "af")], LABELLED_SCHEMA)
    )
    assert tuple(
        identify_languages(make_documents(spark, ["same"]), model).first()
    ) == (0, "af", 0.5)


def test_fit_handles_empty_training_data_and_enforces_max_languages(spark):
    empty_model = fit_languages(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_documents(spark, ["a"]), empty_model).first().lang_pred
        == "und"
    )
    null_text_model = fit_languages(table(spark, [(1, None, "en")], LABELLED_SCHEMA))
    assert (
        identify_languages(make_documents(spark, ["a"]), null_text_model)
        .first()
        .lang_pred
        == "en"
    )
    assert identify_languages(make_documents(spark, []), null_text_model).isEmpty()
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(table(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_languages=1)
