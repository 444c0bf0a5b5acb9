"""Tests for line deduplication against brute-force pairwise edit distances."""

import random

import duckdb
import pytest

from lotbook.llm.edit_distance import banded_edit_distance
from lotbook.llm.line_dedup import dedup_lines
from lotbook.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    make_documents,
    random_text,
    table,
    sort_rows,
)
from tests.support import settings


def apply_random_edits(rng, line, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randrange(2) :]
    return line


@pytest.mark.parametrize("k", [0, 1, 2, 5])
def test_banded_distance_matches_levenshtein_up_to_bound(spark, k):
    rng = random.Random(k)
    lines = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 9, 90])))
        for _ in range(1500)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, rng.randrange(2 * k + 3), "ab😀"))
        for line in lines
    ]
    distances_df = spark.createDataFrame(pairs, "a string, b string").selectExpr(
        f"{banded_edit_distance('a', 'b', k)} AS found",
        f"least(levenshtein(a, b), {k + 1})",
    )
    assert sort_rows(distances_df.distinct().collect()) == [
        (n, n) for n in range(k + 2)
    ]


def brute_force_removed_lines(texts, max_edits):
    lines = [
        (doc_id, *line)
        for doc_id, text in enumerate(texts)
        for line in enumerate(text.split("\n"))
    ]
    return duckdb.execute(
        """WITH lines AS (SELECT unnest($1) AS doc, unnest($2) AS n, unnest($3) AS line)
        SELECT DISTINCT b.doc, b.n FROM lines a JOIN lines b ON (a.doc, a.n) < (b.doc, b.n)
        WHERE (a.line = b.line AND length(a.line) >= 10)
           OR (least(len(a.line), len(b.line)) >= 20 AND levenshtein(a.line, b.line) <= $4)""",
        [*map(list, zip(*lines)), max_edits],
    ).fetchall()


@pytest.mark.parametrize("max_edits, changed", [(2, {}), (3, LARGE_SCALE_CONF)])
def test_removed_lines_match_brute_force(spark, max_edits, changed):
    rng = random.Random(6)
    base_lines = [
        "".join(rng.choices("abcd ", k=n))
        for n in (0, 9, 10, 19, 20, 21, 22, 47, 80) * 4
    ]
    base_lines += base_lines[-1:] * 18
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(5), "abcd")
        for _ in range(800)
    ]
    texts = ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    with settings(spark, changed):
        actual = dedup_lines(
            make_documents(spark, texts), max_edits, pairs_per_task=500
        ).collect()

    removed = [(row.doc_id, n) for row in actual for n in row.removed_lines]
    assert sorted(removed) == sorted(brute_force_removed_lines(texts, max_edits))
    for row in actual:
        doc_lines = texts[row.doc_id].split("\n")
        assert row.text == "\n".join(
            line for n, line in enumerate(doc_lines) if n not in row.removed_lines
        )
        assert (row.n_lines, row.n_removed) == (8, len(row.removed_lines))


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(7), 8000)
    notice = "Alle Größen auf Lager 😀 heute"
    rows = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, f"ok\nok\n{long_text}"),
        (3, f"ok\nok\n{long_text}"),
    ]
    rows += [
        (4, f"x{long_text[:-1]}\nAlle Grüßen auf Lager 😎 heute\n\nend"),
        (5, notice),
    ]
    assert sort_rows(dedup_lines(table(spark, rows)).collect()) == sort_rows(
        [(None, notice, 1, 0, []), (1, "", 0, 0, []), (2, "", 0, 0, [])]
        + [(3, f"ok\nok\n{long_text}", 3, 0, [])] * 2
        + [(4, "\nend", 4, 2, [0, 1]), (5, "", 1, 1, [0])]
    )


def test_query_removes_short_exact_duplicate_lines(spark, tmp_path):
    texts = ["Yes.\n\nx\nYes.", "x\n\nYes!\nYes.\ny"]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert sort_rows(deduplicated_lines(spark, str(tmp_path)).collect()) == [
        (0, "Yes.\n\nx", 4, 1, "3"),
        (1, "\nYes!\ny", 5, 2, "0,3"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
