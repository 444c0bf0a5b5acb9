"""Build word shingle sets for the texts in a shard.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
produces a single shingle containing all its words. A text with no words produces none.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lotbook.llm.arrays import (
    lengths_to_offsets,
    factorize,
    concat_ranges,
    run_start_mask,
    mix64,
)
from lotbook.llm.words import WHITESPACE, Words, split_words

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingles per text. Text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))


def hashed_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return shingles as unsigned 64-bit hashes that are consistent across shards."""
    words = split_words(texts, WHITESPACE)
    padded, starts, bounds = _windows(words, words.hashes(), width)
    hashes = padded[: len(padded) - width + 1].copy()
    for offset in range(1, width):
        hashes *= _ODD_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    return _deduplicate_shingles(mix64(hashes[starts]), bounds)


def numbered_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return shingles as collision-free, zero-based ids that are valid only within ``texts``."""
    words = split_words(texts, WHITESPACE)
    codes, vocabulary = factorize(words.tokens)
    padded, starts, bounds = _windows(words, codes + 1, width)
    base = len(vocabulary) + 1
    shingle_ids = padded[starts]
    for offset in range(1, width):
        if (int(shingle_ids.max(initial=0)) + 1) * base > np.iinfo(np.int64).max:
            shingle_ids, _ = factorize(shingle_ids)
        shingle_ids = shingle_ids * base + padded[starts + offset]
    return _deduplicate_shingles(factorize(shingle_ids)[0], bounds)


def _windows(words: Words, values: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Return per-word ``values`` zero-padded after each text, plus shingle starts and bounds."""
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, values.dtype)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = values
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return (
        padded,
        concat_ranges(padded_offsets[:-1], counts),
        lengths_to_offsets(counts),
    )


def _deduplicate_shingles(values: np.ndarray, bounds: np.ndarray) -> ShingleSets:
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[bounds[bounds < len(values)]] = True
    unique_idx = np.flatnonzero(is_first)
    return ShingleSets(values[unique_idx], np.searchsorted(unique_idx, bounds))
