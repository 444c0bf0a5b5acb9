"""License detection using a positional inverted index of each template's rarest words.

A template that tolerates ``k`` mismatched words is indexed by its ``k + 2`` rarest words (anchors),
so every match has at least two anchors at the expected positions. Each anchor found in a document
votes for the start positions of its templates, and only positions with at least two votes are
verified word by word. Corpus word frequencies therefore affect the scan's cost, never its results.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.arrays import (
    factorize,
    to_list_array_by_row,
    concat_ranges,
    offsets_to_row_indices,
    find_row_indices,
    to_struct_array,
)
from lotbook.llm.license_templates import TEMPLATES, Template
from lotbook.llm.shards import Columns, map_shards, select_texts
from lotbook.llm.words import NON_ALPHANUMERIC, UNKNOWN, Words, split_words

_SCHEMA = """doc_id long, n_words long,
    matches array<struct<start: long, length: long, label: string, template: string, score: double>>
"""
_MIN_VOTES = 2


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.8
) -> DataFrame:
    """Scan documents for text that matches the license templates.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    template matches an equal-length window at the zero-based word offset ``start`` if its required
    phrases and at least a ``min_score`` fraction of all its words match by position. The fraction
    of matching words is the match's score.

    Returns ``doc_id``, ``n_words``, ``matches``, ``labels`` and ``score`` for every input row,
    including duplicates. Matches may overlap and are ordered by start. ``labels`` are distinct and
    sorted, and ``score`` is the highest match score. Null and empty texts have no words, no matches
    and score 0.
    """
    texts = select_texts(docs)
    template_texts = pa.array([template.wording for template in templates])
    _, vocabulary = factorize(split_words(template_texts, NON_ALPHANUMERIC).tokens)
    patterns = [_Pattern.of(template, vocabulary, min_score) for template in templates]
    index = _Index.of(
        patterns, vocabulary, inverse_document_frequencies(texts, vocabulary)
    )

    def scan(shard: pa.RecordBatch) -> Columns:
        words = split_words(shard["text"], NON_ALPHANUMERIC)
        return {
            "doc_id": shard["doc_id"],
            "n_words": words.counts,
            "matches": index.search(words),
        }

    return map_shards(texts, scan, _SCHEMA).selectExpr(
        "*",
        "array_sort(array_distinct(matches.label)) AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def inverse_document_frequencies(
    texts: DataFrame, vocabulary: pa.StringArray
) -> np.ndarray:
    """Compute the smoothed IDF of each word in ``vocabulary`` over all ``texts``."""
    vocab_size = len(vocabulary)

    def count_docs(shard: pa.RecordBatch) -> Columns:
        words = split_words(shard["text"], NON_ALPHANUMERIC)
        codes = words.codes_in(vocabulary)
        doc_word_keys = np.unique(
            (offsets_to_row_indices(words.bounds) * vocab_size + codes)[
                codes != UNKNOWN
            ]
        )
        doc_freqs = np.bincount(doc_word_keys % vocab_size, minlength=vocab_size)
        return {
            "code": np.arange(vocab_size + 1),
            "docs": np.append(doc_freqs, shard.num_rows),
        }

    counts = np.zeros(vocab_size + 1)
    partial_counts = map_shards(
        texts.select("text"), count_docs, "code long, docs long"
    )
    for code, n_docs in partial_counts.groupBy("code").agg(F.sum("docs")).collect():
        counts[code] = n_docs
    return np.log((counts[vocab_size] + 1) / (counts[:vocab_size] + 1))


@dataclass(frozen=True)
class _Pattern:
    """A compiled template: word codes, a required-word mask and the minimum words to match."""

    template: Template
    codes: np.ndarray
    mandatory: np.ndarray
    min_words: int

    @classmethod
    def of(
        cls, template: Template, vocabulary: pa.StringArray, min_score: float
    ) -> "_Pattern":
        parts = split_words(
            pa.array(re.split("[{}]", template.wording)), NON_ALPHANUMERIC
        )
        if not len(parts.tokens):
            raise ValueError(f"a template of {template.label} has no words")
        min_words = max(1, math.ceil(round(min_score * len(parts.tokens), 9)))
        in_braces = offsets_to_row_indices(parts.bounds) % 2 == 1
        return cls(template, parts.codes_in(vocabulary), in_braces, min_words)

    @property
    def votes(self) -> int:
        """The minimum number of anchor hits in any match."""
        return min(_MIN_VOTES, self.min_words)

    def anchors(self, idf: np.ndarray) -> np.ndarray:
        """Return the offsets of the anchor words to index, rarest first."""
        max_mismatches = len(self.codes) - self.min_words
        return np.argsort(-idf[self.codes], kind="stable")[
            : max_mismatches + self.votes
        ]

    def scores(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the match score at each position in ``starts``, or 0 if there is no match."""
        is_equal = codes[starts[:, None] + np.arange(len(self.codes))] == self.codes
        is_match = is_equal[:, self.mandatory].all(axis=1) & (
            is_equal.sum(axis=1) >= self.min_words
        )
        return is_equal.mean(axis=1) * is_match


@dataclass(frozen=True)
class _Index:
    """An inverted index from each anchor word to its (pattern, offset) postings."""

    patterns: Sequence[_Pattern]
    vocabulary: pa.StringArray
    bounds: np.ndarray
    pattern: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(
        cls, patterns: Sequence[_Pattern], vocabulary: pa.StringArray, idf: np.ndarray
    ) -> "_Index":
        postings = sorted(
            (pattern.codes[offset], pattern_id, offset)
            for pattern_id, pattern in enumerate(patterns)
            for offset in pattern.anchors(idf)
        )
        codes, pattern_ids, offsets = np.array(postings).T
        bounds = np.searchsorted(codes, np.arange(len(vocabulary) + 1))
        return cls(patterns, vocabulary, bounds, pattern_ids, offsets)

    def search(self, words: Words) -> pa.ListArray:
        """Return the template matches for each text."""
        codes = words.codes_in(self.vocabulary)
        starts, pattern_ids = self._candidates(codes, words.bounds)
        scores = np.zeros(len(starts))
        for pattern_id in np.unique(pattern_ids):
            mask = pattern_ids == pattern_id
            scores[mask] = self.patterns[pattern_id].scores(codes, starts[mask])

        starts = starts[scores > 0]
        pattern_ids = pattern_ids[scores > 0]
        scores = scores[scores > 0]
        rows = find_row_indices(words.bounds, starts)
        matches = to_struct_array(
            start=starts - words.bounds[rows],
            length=self._lengths()[pattern_ids],
            label=pa.array([p.template.label for p in self.patterns]).take(pattern_ids),
            template=pa.array([p.template.name for p in self.patterns]).take(
                pattern_ids
            ),
            score=scores,
        )
        return to_list_array_by_row(matches, rows, len(words.counts))

    def _lengths(self) -> np.ndarray:
        return np.array([len(pattern.codes) for pattern in self.patterns])

    def _candidates(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts (ascending) and pattern IDs with enough votes within a single text."""
        n_postings = np.diff(self.bounds)
        hits = np.flatnonzero((codes != UNKNOWN) & (n_postings > 0)[codes])
        counts = n_postings[codes[hits]]
        postings = concat_ranges(self.bounds[codes[hits]], counts)
        hits = np.repeat(hits, counts)
        pattern_ids = self.pattern[postings]

        starts = hits - self.offset[postings]
        rows = find_row_indices(bounds, hits)
        in_bounds = (starts >= bounds[rows]) & (
            starts + self._lengths()[pattern_ids] <= bounds[rows + 1]
        )
        keys, votes = np.unique(
            (starts * len(self.patterns) + pattern_ids)[in_bounds], return_counts=True
        )
        starts, pattern_ids = np.divmod(keys, len(self.patterns))
        has_min_votes = (
            votes >= np.array([pattern.votes for pattern in self.patterns])[pattern_ids]
        )
        return starts[has_min_votes], pattern_ids[has_min_votes]
