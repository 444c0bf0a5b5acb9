"""Test the operators' array utilities against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotbook.llm.arrays import to_list_array
from lotbook.llm.shingles import hashed_shingles, numbered_shingles
from lotbook.llm.suffix_array import SENTINEL, SuffixArray
from lotbook.llm.words import NON_ALPHANUMERIC, WHITESPACE, split_words
from tests.llm.corpus import ALPHANUMERIC_WORD, WHITESPACE_TOKEN, words_of

TEXTS = st.lists(st.text("aAb \n\x0b-9Éé 😀\x00", max_size=30), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_regex_tokenization(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    for separators, pattern in (
        (WHITESPACE, WHITESPACE_TOKEN),
        (NON_ALPHANUMERIC, ALPHANUMERIC_WORD),
    ):
        words = split_words(sliced, separators)
        expected = [words_of(text, pattern) for text in texts]
        assert to_list_array(words.tokens, words.bounds).to_pylist() == expected


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_overlaps_match_word_ngram_overlaps(texts, width):
    expected = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    for shingle_fn in (hashed_shingles, numbered_shingles):
        shingle_sets = list(shingle_fn(pa.array(texts, pa.string()), width))
        overlaps = [
            [len(np.intersect1d(a, b)) for a in shingle_sets] for b in shingle_sets
        ]
        assert overlaps == [[len(a & b) for a in expected] for b in expected]
        assert [len(shingles) for shingles in shingle_sets] == [
            len(ngrams) for ngrams in expected
        ]


@given(st.lists(st.integers(SENTINEL, 2), max_size=40), st.integers(1, 7))
@settings(deadline=None)
def test_suffix_ranks_are_equal_iff_prefixes_match_to_depth(tokens, depth):
    tokens = [*tokens, SENTINEL]
    rank = SuffixArray.build(np.array(tokens), depth).rank
    for i in range(len(tokens)):
        for j in range(i):
            prefix = tokens[i : i + depth]
            assert (rank[i] == rank[j]) == (
                prefix == tokens[j : j + depth] and SENTINEL not in prefix
            )


@given(
    st.lists(st.integers(SENTINEL, 2), max_size=40),
    st.lists(st.integers(0, 2), max_size=6),
)
@settings(deadline=None)
def test_search_finds_all_matches_of_every_length(tokens, query):
    suffix_array = SuffixArray.build(np.array([*tokens, SENTINEL]), 6)
    actual = {
        (start, matches.length, position)
        for matches in suffix_array.search(np.array([*query, SENTINEL]))
        for start, low, high in zip(matches.starts, matches.low, matches.high)
        for position in suffix_array.order[low:high]
    }
    assert actual == {
        (start, length, position)
        for start in range(len(query))
        for length in range(1, len(query) - start + 1)
        for position in range(len(tokens))
        if tokens[position : position + length] == query[start : start + length]
    }
