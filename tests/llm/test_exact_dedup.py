"""Test exact deduplication against a dict-based reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from lotbook.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_duplicate_filter,
)
from lotbook.llm.staging import stage_table
from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    sort_rows,
    with_edge_case_ids,
)
from tests.support import settings


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized = re.sub("[\x20\x09-\x0d]", "", text or "")
        groups[hashlib.sha256(normalized.encode()).hexdigest()].append((doc_id, text))
    for members in groups.values():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
    return groups


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [random_text(rng, 6) for _ in range(400)] + [random_text(rng, 50_000)] * 2
    for n_duplicates, text in zip([1, 2, 3, 4, 5, 300], texts):
        texts += [
            text.replace(" ", rng.choice(["", " ", "\n\t"]))
            for _ in range(n_duplicates)
        ]
    texts += ["😀 b", "😀b ", "😀 b", "Case", "case"]
    rng.shuffle(texts)
    return with_edge_case_ids([*EDGE_CASE_TEXTS, *texts])


@pytest.mark.parametrize("max_filter_words", [1 << 22, 2])
def test_duplicate_groups_match_reference(spark, rows, max_filter_words):
    expected = [
        (doc_id, members[0][0], len(members), rank == 0, digest, len(text or ""))
        for digest, members in reference_duplicate_groups(rows).items()
        for rank, (doc_id, text) in enumerate(members)
    ]
    actual = find_exact_duplicates(table(spark, rows), max_filter_words).collect()
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("changed", [{}, LARGE_SCALE_CONF])
def test_keeps_exactly_one_row_per_duplicate_group(spark, rows, changed):
    docs = table(spark, rows, "doc_id int, text string")
    with settings(spark, changed):
        deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [members[0] for members in reference_duplicate_groups(rows).values()]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    digests = spark.range(20_000).selectExpr(
        "id", "sha2(string(id % 19000), 256) AS text_sha256"
    )
    bloom_filter = build_duplicate_filter(stage_table(digests, "digests"), 1 << 22)
    candidates_df, unique_df = bloom_filter.split(digests, "text_sha256")
    assert unique_df.where("id % 19000 < 1000").isEmpty()
    assert candidates_df.where("id % 19000 >= 1000").count() < 0.05 * 18_000


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
