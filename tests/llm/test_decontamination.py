"""Test decontamination against a brute-force search for every benchmark n-gram in every text."""

import hashlib
import random

import pytest

from lotbook.llm import queries
from lotbook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    ALPHANUMERIC_WORD,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    sort_rows,
    with_edge_case_ids,
    words_of,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_overlap(text, items):
    words = words_of(text, ALPHANUMERIC_WORD)
    matched_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item_text in items:
        item_words = words_of(item_text, ALPHANUMERIC_WORD)
        for length in range(min(10, len(item_words)) or 1, len(item_words) + 1):
            ngrams = {
                tuple(item_words[i : i + length])
                for i in range(len(item_words) - length + 1)
            }
            starts = [
                i for i in range(len(words)) if tuple(words[i : i + length]) in ngrams
            ]
            if not starts:
                break
            matched_positions.update(
                i for start in starts for i in range(start, start + length)
            )
            matched_ids.update([] if item_id is None else [str(item_id)])
            longest_match = max(longest_match, length)
    return (
        len(words),
        longest_match,
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("block_bytes", [4 << 20, 700])
def test_contamination_matches_brute_force_reference(spark, block_bytes):
    rng = random.Random(3)
    items = [
        (n, random_text(rng, rng.choice([2, 9, 10, 11, 40]), 30)) for n in range(14)
    ]
    items += [
        items[0],
        (3, random_text(rng, 12)),
        (20, items[5][1]),
        (None, random_text(rng, 15)),
    ]
    items += [(21, None), (22, "?!"), (23, "Again " * 12)]

    def sample_passage():
        words = (rng.choice(items)[1] or "").split()
        start = rng.randrange(3)
        return rng.choice([" ", ", ", "\n"]).join(
            words[start : start + rng.randrange(8, 30)]
        )

    texts = [
        f"{sample_passage()} {random_text(rng, rng.randrange(4), 30)} {sample_passage()}"
        for _ in range(120)
    ]
    rows = with_edge_case_ids(
        [*texts, f"{random_text(rng, 5000)} {items[15][1].upper()}", *EDGE_CASE_TEXTS]
    )
    actual_df = find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), 10, block_bytes
    )
    expected = [(doc_id, *reference_overlap(text, items)) for doc_id, text in rows]
    assert sort_rows(actual_df.drop("matches").collect()) == sort_rows(expected)


def test_matches_are_maximal_and_never_span_documents(spark, tmp_path):
    item_text = "a b c d e f g h i j k l"
    docs = make_documents(
        spark,
        [f"x y {item_text} z", "x a b c d e", "f g h i j k l", "a b c d e f g h i"],
    )
    benchmark = table(spark, [(10, item_text), (9, "k l z")], ITEMS_SCHEMA)
    contaminated_rows = (
        find_contamination(docs, benchmark).where("contaminated").collect()
    )
    assert [(row.doc_id, row.matches) for row in contaminated_rows] == [
        (0, [(2, 12), (12, 3)])
    ]

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3]

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    first, second, *_ = sorted(
        queries.benchmark_overlap(spark, str(tmp_path)).collect()
    )
    assert tuple(first) == (0, 15, 13, 2, hashlib.sha256(b"10,9").hexdigest(), True, 12)
    assert tuple(second) == (1, 6, 0, 0, hashlib.sha256(b"").hexdigest(), False, 0)


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        make_documents(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, ["a", None]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 2
    )
