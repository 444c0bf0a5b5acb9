"""Tests for language model scores against reference formulas computed with exact fractions."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from lotbook.llm import queries
from lotbook.llm.lm_scoring import score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_edge_case_ids,
    words_of,
)
from tests.support import make_df, written_plans


def bits_with_context(text, depth):
    """Yield (earlier bits in the byte, previous `depth` bytes reversed, bit) for each bit of the text."""
    data = b"\n" * depth + " ".join(words_of(text)).encode() + b"\n"
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index][::-1], bits[
                bit_index
            ]


def weighted_probability(events, depth=0):
    """Return the context tree weighting (CTW) probability of a sequence of (context, bit) events."""
    estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or depth == len(events[0][0]):
        return estimate
    children_probability = math.prod(
        weighted_probability(
            [event for event in events if event[0][depth] == byte], depth + 1
        )
        for byte in {context[depth] for context, _ in events}
    )
    return (estimate + children_probability) / 2


@pytest.mark.parametrize("depth, max_broadcast_keys", [(0, 1 << 22), (3, 20)])
def test_code_lengths_match_context_tree_weighting(spark, depth, max_broadcast_keys):
    texts = ["abab abab é", "AB\tba abba", "", "abab ab", "zé", None]
    training_events = [
        event for text in texts[:3] for event in bits_with_context(text, depth)
    ]
    docs_df = make_documents(spark, texts)
    is_training = col("doc_id") < 3
    scored_df = score_texts(
        docs_df, is_training, depth, max_broadcast_keys=max_broadcast_keys
    )
    for row in scored_df.collect():
        expected = 0
        for prefix, context, bit in bits_with_context(texts[row.doc_id], depth):
            prefix_events = [
                event[1:] for event in training_events if event[0] == prefix
            ]
            joint_probability = weighted_probability([*prefix_events, (context, bit)])
            expected += math.log10(
                joint_probability / weighted_probability(prefix_events)
            )
        assert row.score == pytest.approx(expected, rel=1e-8)
        assert row.bits_per_byte == pytest.approx(
            -expected / math.log10(2) / row.n_bytes
        )


def test_base_scores_match_smoothed_unigram_model(spark):
    rng = random.Random(11)
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            random_text(rng, 40_000, 900),
            *(random_text(rng, 30) for _ in range(20)),
        ]
    )
    tokenized_docs = [[*words_of(text), None] for _, text in rows]
    training_docs = [
        tokens
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if doc_id and doc_id % 3
    ]
    counts = Counter(token for tokens in training_docs for token in tokens)
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (doc_id, len(tokens), sum(token in counts for token in tokens), counts.total())
        + (sum(math.log10((counts[token] + 0.1) / total) for token in tokens),)
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]
    scored_df = score_texts(
        table(spark, rows), col("doc_id") % 3 != 0, 1, max_broadcast_keys=1000
    )

    def sort_and_flatten(results):
        sorted_rows = sorted(results, key=lambda row: (str(row[0]), row[4]))
        return [value for row in sorted_rows for value in row[:5]]

    assert sort_and_flatten(scored_df.collect()) == pytest.approx(
        sort_and_flatten(expected)
    )


def test_held_out_text_has_low_bits_per_byte(spark, sample_dir):
    held_out_df = queries.text_likelihoods(spark, sample_dir).where("held_out")
    assert 1 < held_out_df.selectExpr("median(bits_per_byte)").first()[0] < 3


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = score_texts(make_documents(spark, ["ab c"]), lit(False), depth=1).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.n_bytes) == (3, 0, 0, 5)
    assert (row.base_score, row.bits_per_byte) == pytest.approx((0, 8))
    assert score_texts(make_documents(spark, []), lit(True), depth=1).isEmpty()


def test_does_not_broadcast_tables_that_scale_with_corpus(spark, monkeypatch):
    docs_df = make_df(
        spark, "doc_id long, text string", [(1, "a red fox"), (2, "a grey owl")]
    )
    with written_plans(spark, monkeypatch) as plans:
        score_texts(docs_df, lit(True), depth=1, max_broadcast_keys=2).explain()
    assert "SortMergeJoin" in plans.getvalue() and "Broadcast" not in plans.getvalue()
