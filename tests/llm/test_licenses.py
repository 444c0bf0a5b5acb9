"""Tests for license scanning against a brute-force sliding-window template matcher."""

import random
import re

import pytest

from lotbook.llm import queries
from lotbook.llm.license_templates import TEMPLATES, Template
from lotbook.llm.licenses import scan_licenses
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


def sliding_window_matches(text):
    words = words_of(text, ALPHANUMERIC_WORD)
    matches = []
    for template in TEMPLATES:
        template_words = [
            (word, part_index % 2)
            for part_index, part in enumerate(re.split("[{}]", template.wording))
            for word in words_of(part, ALPHANUMERIC_WORD)
        ]
        for start in range(len(words) - len(template_words) + 1):
            mismatches = [
                required
                for i, (word, required) in enumerate(template_words)
                if words[start + i] != word
            ]
            if not any(mismatches) and 5 * len(mismatches) <= len(template_words):
                matches.append(
                    (
                        start,
                        template.name,
                        round(1 - len(mismatches) / len(template_words), 9),
                    )
                )
    return len(words), sorted(matches)


def test_scan_matches_sliding_window_reference(spark):
    rng = random.Random(2)

    def make_noisy_name():
        words = rng.choice(TEMPLATES).name.split()
        return " ".join(word if rng.random() < 0.88 else "other" for word in words)

    texts = [
        f"{random_text(rng, rng.randrange(3))} {make_noisy_name()}\n{make_noisy_name()}"
        for _ in range(200)
    ]
    texts += [
        "ends in MIT",
        "License begins",
        random_text(rng, 5000) + " mit license",
        *EDGE_CASE_TEXTS,
    ]
    rows = with_edge_case_ids(texts)
    actual = [
        (
            r.doc_id,
            r.n_words,
            sorted((m.start, m.template, round(m.score, 9)) for m in r.matches),
        )
        for r in scan_licenses(table(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *sliding_window_matches(text)) for doc_id, text in rows
    )
    assert any(score < 1 for *_, matches in actual for *_, score in matches)


def test_report_counts_license_families_and_adds_detailed_labels(spark, tmp_path):
    texts = [
        "The MIT\nLicense; an apache-license; (mit) LICENSE.",
        "Licensed under the Apache License, Version 2.0. All rights reserved.",
        "submit license, mit licensed",
        None,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, queries.license_scan(spark, str(tmp_path)).collect())) == [
        (0, 8, 3, 1, 6, "apache,mit", "apache,mit", 1.0),
        (1, 11, 1, 3, 3, "apache", "all-rights-reserved,apache,apache-2.0", 1.0),
        (2, 4, 0, None, None, "", "", 0.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(make_documents(spark, []), [Template("blank", "{--}")])
