"""A suffix array over the token codes of one shard, built by prefix doubling."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lotbook.llm.arrays import run_start_mask

# Text terminator. It matches no token, not even another sentinel, so matches never span texts.
SENTINEL = -1


def append_sentinels(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a sentinel to each text and return the token stream with its updated offsets."""
    return np.insert(codes, offsets[1:], SENTINEL), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class Matches:
    """The query suffixes at ``starts`` share a ``length``-token prefix with ``order[low:high]``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array where ``order`` holds the start positions of the sorted ``tokens`` suffixes.

    Two suffixes have the same ``rank`` if they are equal up to the build depth.
    """

    tokens: np.ndarray
    order: np.ndarray
    rank: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray, depth: int) -> "SuffixArray":
        """Sort the suffixes of a sentinel-terminated stream by their first ``depth`` tokens.

        Each pass doubles the prefix length and sorts only the suffixes that are still tied.
        """
        order = np.argsort(tokens)
        rank = np.empty(len(tokens), np.int64)
        active = np.arange(len(tokens))
        is_run_start = run_start_mask(tokens[order]) | (tokens[order] == SENTINEL)
        prefix_length = 1
        while len(active):
            rank[order[active]] = np.maximum.accumulate(
                np.where(is_run_start, active, 0)
            )
            if prefix_length >= depth:
                break
            active = active[~(is_run_start & np.append(is_run_start[1:], True))]
            step = min(prefix_length, depth - prefix_length)
            tied = order[active]
            keys = rank[tied] * len(tokens) + rank[tied + step]
            sort_indices = np.argsort(keys)
            order[active] = tied[sort_indices]
            is_run_start = run_start_mask(keys[sort_indices])
            prefix_length += step
        return cls(tokens, order, rank)

    def search(self, query: np.ndarray) -> Iterator[Matches]:
        """Binary-search all suffixes of ``query`` at once, for lengths 1, 2, ... while any match.

        ``query`` must end in a sentinel, and no sentinel-free run may exceed the build depth.
        """
        starts = np.flatnonzero(query != SENTINEL)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            targets = query[starts + length]
            low = self._first_not_below(targets, length, low, high)
            high = self._first_not_below(targets + 1, length, low, high)
            has_match = (low < high) & (targets != SENTINEL)
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            length += 1
            yield Matches(length, starts, low, high)

    def _first_not_below(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound of each target in its range, comparing tokens at ``offset``."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[middle] + offset] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low
