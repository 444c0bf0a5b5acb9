"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from lotbook.llm.components import connected_components
from lotbook.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from lotbook.llm.pigeonhole import Similarity, find_candidates
from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    sort_rows,
    with_edge_case_ids,
    words_of,
)
from tests.support import settings


def shingles(text, width):
    words = words_of(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs(shingle_sets, threshold):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_clusters(rows, threshold, width):
    shingle_sets = [shingles(text, width) for _, text in rows]
    roots = find_component_roots(
        range(len(rows)), similar_pairs(shingle_sets, threshold)
    )
    ids_by_root = {
        r: [rows[i][0] for i in roots if roots[i] == r] for r in set(roots.values())
    }
    return [
        (
            doc_id,
            len(shingle_sets[i]),
            min(set(ids_by_root[roots[i]]) - {None}, default=None),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_texts(seed):
    """Generate text groups near the similarity threshold and size-band boundaries, plus one large cluster."""
    rng, texts = random.Random(seed), []

    def mutate(words):
        words, pos = list(words), rng.choice(
            [0, len(words), rng.randrange(len(words) + 1)]
        )
        words[pos : pos + rng.randrange(3)] = random_text(rng, rng.randrange(4)).split()
        return words

    for length in (1, 4, 7, 8, 11, 12, 19, 20, 33, 36, 66, 68, 130, 260):
        variants = [random_text(rng, length).split()]
        variants += [
            variants[0][: length * 4 // 5],
            variants[0] + random_text(rng, length // 4).split(),
        ]
        for _ in range(9):
            variants.append(mutate(rng.choice(variants)))
        texts += map(" ".join, variants)
    base = random_text(rng, 70).split()
    texts += [" ".join(mutate(mutate(base) if n % 3 else base)) for n in range(120)]
    texts += [random_text(rng, rng.randrange(14), 2) for _ in range(60)]
    texts += [
        f"{' '.join(base[:30])} {random_text(rng, rng.randrange(25))}"
        for _ in range(30)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold, width", [(0.75, 5), (0.4, 2)])
def test_components_match_brute_force(spark, threshold, width):
    long_text = random_text(random.Random(0), 6000)
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            long_text,
            f"{long_text.upper()} more",
            *make_near_duplicate_texts(1),
        ]
    )
    actual = find_near_duplicates(table(spark, rows), threshold, width).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_clusters(rows, Fraction(str(threshold)), width)
    )


def test_split_partitions_and_salted_joins_preserve_components(spark):
    rows = list(enumerate(make_near_duplicate_texts(2)))
    with settings(spark, LARGE_SCALE_CONF):
        actual = find_near_duplicates(table(spark, rows), home_bytes=4000).collect()
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows, Fraction(3, 4), 5))


def test_link_counts_match_brute_force(spark):
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, *make_near_duplicate_texts(4)])
    pairs = similar_pairs([shingles(text, 5) for _, text in rows], Fraction(3, 4))
    n_links = Counter(index for pair in pairs for index in pair)
    expected = [
        (*row, n_links[n])
        for n, row in enumerate(brute_force_clusters(rows, Fraction(3, 4), 5))
    ]
    actual = find_near_duplicates(
        table(spark, rows), home_bytes=20_000, count_links=True
    ).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_pigeonhole_filter_has_full_recall_and_few_false_positives(spark):
    similarity = Similarity(5, Fraction(3, 4))
    texts = [text for text in make_near_duplicate_texts(3) if text]
    shingle_sets = [shingles(text, 5) for text in texts]
    texts_df = spark.createDataFrame(
        list(enumerate(texts)), "set_id long, text string"
    ).coalesce(3)
    candidates = find_candidates(texts_df, sum(map(len, shingle_sets)), similarity)
    joined_df = candidates.probes.join(
        candidates.postings.toDF("other", "bucket"), "bucket"
    )
    pairs = (
        joined_df.selectExpr("least(set_id, other)", "greatest(set_id, other)")
        .distinct()
        .collect()
    )
    assert set(similar_pairs(shingle_sets, Fraction(3, 4))) <= set(map(tuple, pairs))
    assert (
        sum(shingle_sets[i].isdisjoint(shingle_sets[j]) for i, j in pairs)
        < len(texts) ** 2 / 100
    )


def test_deduplicates_at_exact_threshold_and_keeps_smallest_id(spark):
    texts = [
        "a b c d e f g h",
        "A  b c d e f\ng",
        "a b c d e x y",
        "one two",
        "ONE two",
        "",
        "",
    ]
    docs_df = make_documents(spark, texts)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3, 5, 6]


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_chains_stars_and_self_loops_resolve_to_smallest_node(spark):
    rng = random.Random(4)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    edges += [(rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(45)]
    actual = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    ).rows.collect()
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert sort_rows(actual) == sort_rows(
        (n, root) for n, root in expected.items() if n != root
    )
