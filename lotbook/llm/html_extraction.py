"""Extract the main text of web pages by removing content repeated across a host's pages.

The token streams of a host's pages are concatenated and indexed in a suffix array, where long
substrings that recur on different pages are adjacent. Blocks covered by these substrings are
boilerplate, and the rest are kept. Repetition alone misclassifies reader comments, which are
unique, and lines quoted by many articles, which are not, so markup takes precedence where it
identifies them.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    lit,
    lower,
    octet_length,
    regexp_extract,
)

from lotbook.llm.arrays import (
    lengths_to_offsets,
    factorize,
    to_list_array,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_row_indices,
    run_start_mask,
    mix64,
)
from lotbook.llm.html_blocks import OUTSIDE, PAGE, Block, ElementContext, parse_blocks
from lotbook.llm.shards import Columns, map_groups, sanitize_text
from lotbook.llm.staging import stage_table
from lotbook.llm.suffix_array import SENTINEL, SuffixArray
from lotbook.llm.words import Words, split_words

_HOST = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
_BYTES_PER_PAGE = 256
_BUCKETS_PER_SHARD = 2

# Minimum fraction of a block's tokens, or a slot's blocks, that must recur to count it as repeated.
_MAJORITY_THRESHOLD = 0.8


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    min_pages: int = 2,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per row of ``pages`` (page_id, url, html), with its article as ``text``.

    Blocks are joined in page order with a single space. Also returns ``page_id``, ``url``,
    ``n_blocks`` (all visible blocks) and ``n_repeated`` (blocks covered by substrings of at least
    ``min_tokens`` that occur on ``min_pages`` distinct pages of the host). Pages with the same
    article count as one, so duplicate pages and rows keep their text. Null or empty HTML produces
    empty text. Pages whose URL is null or has no host are treated as a single host.

    A host with more than ``shard_bytes`` of HTML is hash-partitioned into shards of that size, each
    with its own suffix array. Substring counts (by 64-bit hash) and each slot's fraction of
    repeated blocks are then aggregated across its shards, so results do not depend on shard size.
    """
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").alias("html"),
        lower(regexp_extract(sanitize_text("url"), _HOST, 1)).alias("host"),
    )
    n_shards = ceil(F.sum(octet_length("html") + _BYTES_PER_PAGE) / shard_bytes)
    large_hosts = (
        pages_with_host.groupBy("host")
        .agg(n_shards.alias("n_shards"))
        .where("n_shards > 1")
    )
    large_hosts = stage_table(large_hosts, "large-hosts")
    sharded_pages = large_hosts.attach_to(pages_with_host, ["host"], "left").selectExpr(
        "*", "pmod(xxhash64(page_id, url, html), coalesce(n_shards, 1)) AS shard"
    )
    null_array = lit(None).cast("array<long>")
    rows = sharded_pages.withColumns({"windows": null_array, "templates": null_array})
    if large_hosts.count:
        large_host_pages = sharded_pages.where("n_shards > 1")
        windows = _find_recurring_windows(large_host_pages, min_tokens, min_pages)
        pages_and_windows = large_host_pages.unionByName(
            windows, allowMissingColumns=True
        )
        for shard_metadata in (
            windows,
            _find_template_slots(pages_and_windows, min_tokens, min_pages),
        ):
            rows = rows.unionByName(shard_metadata, allowMissingColumns=True)
    return map_groups(
        rows,
        ["host", "shard"],
        lambda shard: _extract(shard, min_tokens, min_pages),
        "page_id long, url string, text string, n_blocks long, n_repeated long",
    )


def _find_recurring_windows(
    sharded_pages: DataFrame, min_tokens: int, min_pages: int
) -> DataFrame:
    """Find the ``windows`` per ``host`` and ``shard`` that reach ``min_pages`` only across shards.

    A window is the hash of ``min_tokens`` consecutive tokens. Windows are counted in buckets, whose
    number grows with the host's size. Each shard emits at most ``min_pages`` distinct article
    hashes per window, so a window that occurs on every page does not skew its bucket.
    """

    def emit_windows(shard: pa.RecordBatch) -> Columns:
        site = _Site(shard["html"])
        window_hashes, block_indices = site.windows(site.words(), min_tokens)
        article_hashes = site.editions[site.page_of_block[block_indices]]
        article_rank, n_pages = _count_distinct_articles(window_hashes, article_hashes)
        emit_mask = (0 < article_rank) & (article_rank <= min_pages)
        bucket_ids = window_hashes[emit_mask] % (
            shard["n_shards"][0].as_py() * _BUCKETS_PER_SHARD
        )
        buckets, packed = _collect_lists_by_key(
            bucket_ids,
            windows=window_hashes[emit_mask],
            editions=article_hashes[emit_mask],
            asks=n_pages[emit_mask] < min_pages,
        )
        return {
            **_repeat_group_keys(shard, ["host", "shard"], len(buckets)),
            "bucket": buckets,
            **packed,
        }

    def reduce_bucket(bucket: pa.RecordBatch) -> Columns:
        window_hashes = _flatten_to_numpy(bucket["windows"])
        _, n_pages = _count_distinct_articles(
            window_hashes, _flatten_to_numpy(bucket["editions"])
        )
        is_recurring = _flatten_to_numpy(bucket["asks"]) & (n_pages >= min_pages)
        source_shards = np.repeat(
            bucket["shard"].to_numpy(), bucket["windows"].value_lengths()
        )
        shards, packed = _collect_lists_by_key(
            source_shards[is_recurring], windows=window_hashes[is_recurring]
        )
        return {
            **_repeat_group_keys(bucket, ["host"], len(shards)),
            "shard": shards,
            **packed,
        }

    schema = "host string, shard long, windows array<long>"
    occurrence_schema = (
        f"{schema}, bucket long, editions array<long>, asks array<boolean>"
    )
    occurrences = map_groups(
        sharded_pages, ["host", "shard"], emit_windows, occurrence_schema
    )
    return stage_table(
        map_groups(occurrences, ["host", "bucket"], reduce_bucket, schema), "windows"
    ).rows


def _count_distinct_articles(
    window_hashes: np.ndarray, article_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's rank among its window's distinct articles, and their count.

    Ranks start at 1. Subsequent occurrences in the same article get rank 0.
    """
    codes, _ = factorize(window_hashes)
    article_rank = np.ones(len(window_hashes), np.int64)
    repeated_indices = np.flatnonzero(np.bincount(codes)[codes] > 1)
    repeated_indices = repeated_indices[
        np.lexsort([article_hashes[repeated_indices], codes[repeated_indices]])
    ]
    article_rank[repeated_indices] = 0
    first_indices = repeated_indices[
        run_start_mask(codes[repeated_indices])
        | run_start_mask(article_hashes[repeated_indices])
    ]
    article_rank[first_indices] = (
        1
        + np.arange(len(first_indices))
        - np.searchsorted(codes[first_indices], codes[first_indices])
    )
    return article_rank, np.bincount(codes[article_rank > 0])[codes]


def _collect_lists_by_key(
    keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Return the distinct ``keys`` and, for each of ``columns``, a list of values per key."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    offsets = np.append(starts, len(order))
    packed = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return keys[order[starts]], packed


def _repeat_group_keys(
    group: pa.RecordBatch, keys: Sequence[str], n_rows: int
) -> Columns:
    return {key: pa.repeat(group[key][0], n_rows) for key in keys}


def _flatten_to_numpy(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _find_template_slots(
    sharded_pages: DataFrame, min_tokens: int, min_pages: int
) -> DataFrame:
    """Find the ``templates`` per ``host`` and ``shard``: slots that mostly repeat host-wide."""

    def count_blocks_by_slot(shard: pa.RecordBatch) -> Columns:
        site = _Site(shard["html"].drop_null())
        is_repeated = site.covered(
            min_tokens, min_pages, _flatten_to_numpy(shard["windows"])
        )
        n_blocks, n_repeated = site.count_slots(is_repeated)
        keys = _repeat_group_keys(shard, ["host", "shard"], len(site.slots))
        return {
            **keys,
            "slot": site.slots,
            "n_blocks": n_blocks,
            "n_repeated": n_repeated,
        }

    key_columns = ["host", "slot"]
    schema = "host string, shard long, slot long, n_blocks long, n_repeated long"
    slot_counts = stage_table(
        map_groups(sharded_pages, ["host", "shard"], count_blocks_by_slot, schema),
        "slots",
    ).rows
    is_template = F.sum("n_repeated") >= _MAJORITY_THRESHOLD * F.sum("n_blocks")
    templates = (
        slot_counts.groupBy(key_columns)
        .agg(is_template.alias("mostly"))
        .where("mostly")
        .select(key_columns)
    )
    shard_templates = stage_table(templates, "templates").attach_to(
        slot_counts, key_columns
    )
    return shard_templates.groupBy("host", "shard").agg(
        collect_list("slot").alias("templates")
    )


def _extract(shard: pa.RecordBatch, min_tokens: int, min_pages: int) -> Columns:
    pages = shard.filter(shard["html"].is_valid())
    site = _Site(pages["html"])
    is_repeated = site.covered(
        min_tokens, min_pages, _flatten_to_numpy(shard["windows"])
    )
    if pages["n_shards"][0].is_valid:
        in_template_slot = np.isin(site.slots, _flatten_to_numpy(shard["templates"]))[
            site.slot
        ]
    else:
        n_blocks, n_repeated = site.count_slots(is_repeated)
        in_template_slot = (n_repeated >= _MAJORITY_THRESHOLD * n_blocks)[site.slot]
    return {
        "page_id": pages["page_id"],
        "url": pages["url"],
        "text": [
            page.main_text(is_repeated[start:end], in_template_slot[start:end])
            for page, start, end in zip(site.pages, site.bounds, site.bounds[1:])
        ],
        "n_blocks": np.diff(site.bounds),
        "n_repeated": row_sums(is_repeated, site.bounds),
    }


def _hash_texts(texts: Iterable[str]) -> np.ndarray:
    hashes = (xxhash.xxh3_64_intdigest(text.encode().lower()) for text in texts)
    return np.fromiter(hashes, np.uint64).view(np.int64)


class _Site:
    """Parsed pages and a flat list of their blocks. ``editions`` holds each page's article hash."""

    def __init__(self, html_pages: pa.StringArray):
        context_cache: dict[tuple, ElementContext] = {}
        self.pages = [
            _Page.of(parse_blocks(html.as_py(), context_cache)) for html in html_pages
        ]
        self.editions = _hash_texts(page.text_of(page.eligible) for page in self.pages)
        self.blocks = [block for page in self.pages for block in page.blocks]
        self.bounds = lengths_to_offsets([len(page.blocks) for page in self.pages])
        self.page_of_block = offsets_to_row_indices(self.bounds)
        slots = np.array([block.place.slot for block in self.blocks], np.uint64)
        self.slots, self.slot = np.unique(slots.view(np.int64), return_inverse=True)

    def count_slots(self, is_repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and repeated block counts for each of the ``slots``."""
        return np.bincount(self.slot), np.bincount(
            self.slot[is_repeated], minlength=len(self.slots)
        )

    def words(self) -> Words:
        """Tokenize each block into words."""
        return split_words(
            pa.array([block.text for block in self.blocks], pa.string()), b" "
        )

    def windows(self, words: Words, min_tokens: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard-independent hash and the block index of each ``min_tokens`` window."""
        lengths = np.maximum(words.counts, min_tokens)
        block_starts = lengths_to_offsets(lengths)[:-1]
        window_counts = lengths - min_tokens + 1
        tokens = np.repeat(self.slots[self.slot].view(np.uint64), lengths)
        tokens[concat_ranges(block_starts, words.counts)] = words.hashes()
        window_starts = concat_ranges(block_starts, window_counts)
        hashes = np.zeros(len(window_starts), np.uint64)
        for offset in range(min_tokens):
            hashes = mix64(hashes + tokens[window_starts + offset])
        return hashes.view(np.int64), offsets_to_row_indices(
            lengths_to_offsets(window_counts)
        )

    def covered(
        self, min_tokens: int, min_pages: int, cross_shard_windows: np.ndarray
    ) -> np.ndarray:
        """Flag the blocks mostly covered by long substrings that recur on at least ``min_pages``.

        A block's tokens are its words. Short blocks are padded with a token for their slot, so
        they match only when the entire block recurs in the same slot. ``cross_shard_windows``
        holds the window hashes that recur once the host's other shards are also counted.
        """
        words = self.words()
        codes, vocabulary = factorize(words.tokens)
        lengths = np.maximum(words.counts, min_tokens)
        block_offsets = lengths_to_offsets(lengths + 1)
        tokens = np.repeat((self.slot + len(vocabulary)).astype(np.int32), lengths + 1)
        tokens[concat_ranges(block_offsets[:-1], words.counts)] = codes
        tokens[block_offsets[1:] - 1] = SENTINEL

        rank = SuffixArray.build(tokens, min_tokens).rank
        candidate_starts = np.flatnonzero((np.bincount(rank) >= min_pages)[rank])
        article_codes = factorize(self.editions)[0][
            self.page_of_block[find_row_indices(block_offsets, candidate_starts)]
        ]
        occurrence_keys = np.sort(
            rank[candidate_starts] * len(self.pages) + article_codes
        )
        n_pages = np.bincount(
            occurrence_keys[run_start_mask(occurrence_keys)] // len(self.pages)
        )

        is_covered = np.zeros(len(tokens), bool)
        window_starts = candidate_starts[n_pages[rank[candidate_starts]] >= min_pages]
        if len(cross_shard_windows):
            is_cross_shard = np.isin(
                self.windows(words, min_tokens)[0], cross_shard_windows
            )
            window_starts = np.append(
                window_starts,
                concat_ranges(block_offsets[:-1], lengths - min_tokens + 1)[
                    is_cross_shard
                ],
            )
        for offset in range(min_tokens):
            is_covered[window_starts + offset] = True
        return row_sums(is_covered, block_offsets) >= _MAJORITY_THRESHOLD * lengths


@dataclass(frozen=True)
class _Page:
    """A page's blocks and the indices of those eligible as article content, based on markup."""

    blocks: Sequence[Block]
    eligible: Sequence[int]

    @classmethod
    def of(cls, blocks: Sequence[Block]) -> "_Page":
        """Mark non-boilerplate blocks as eligible, limited to an article or main element if present.

        A page marked entirely as boilerplate may have its article wrapped in a form or similar.
        """
        contexts = [block.place for block in blocks]
        priorities = [(context.chrome, -context.landmark) for context in contexts]
        best_priority = min(
            (p for p in priorities if p[0] == 0 or p[1] != OUTSIDE), default=None
        )
        return cls(
            blocks,
            [
                index
                for index, priority in enumerate(priorities)
                if priority == best_priority
            ],
        )

    def text_of(self, indices: Sequence[int]) -> str:
        """Join the text of the blocks at ``indices`` with spaces."""
        return " ".join(self.blocks[index].text for index in indices)

    def main_text(self, is_repeated: np.ndarray, in_template_slot: np.ndarray) -> str:
        """Return the text of the eligible blocks, with boilerplate removed.

        The group with the most unique text is the article body and is kept in full. Any other
        block is dropped if it is repeated, is in a template slot (one with mostly repeated blocks),
        or is a list of links. Inside an article or main element, a block is dropped only if the
        first two conditions both hold, and the title is always kept.
        """
        unique_chars: Counter[tuple] = Counter()
        total_chars: Counter[tuple] = Counter()
        for index in self.eligible:
            block = self.blocks[index]
            total_chars[block.group] += len(block.text) * (not block.is_links)
            if not (is_repeated[index] or block.is_links):
                unique_chars[block.group] += len(block.text)
        body_group = max(
            total_chars,
            key=lambda group: (unique_chars[group], total_chars[group]),
            default=None,
        )

        def should_keep(index: int) -> bool:
            block = self.blocks[index]
            if block.place.landmark != OUTSIDE:
                is_template = (
                    is_repeated[index]
                    and in_template_slot[index]
                    and block.place.tag != "h1"
                )
                return block.group == body_group or not is_template
            if block.group != body_group:
                return not (
                    is_repeated[index] or in_template_slot[index] or block.is_links
                )
            has_distinct_body = (
                body_group != (PAGE, "") and unique_chars[body_group] > 0
            )
            return has_distinct_body or not (is_repeated[index] or block.is_links)

        return self.text_of([index for index in self.eligible if should_keep(index)])
