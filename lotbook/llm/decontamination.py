"""Benchmark decontamination with suffix arrays over the training text.

A word-level suffix array is built for each shard of documents, then binary-searched for every
suffix of every benchmark item. The benchmark is broadcast in blocks sized by byte count, so the
search never shuffles the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, flatten, xxhash64

from lotbook.llm.arrays import (
    factorize,
    to_list_array_by_row,
    concat_ranges,
    offsets_to_row_indices,
    find_row_indices,
    run_start_mask,
    to_struct_array,
)
from lotbook.llm.shards import (
    Columns,
    filter_by_text,
    map_partitions,
    select_texts,
    sanitize_text,
)
from lotbook.llm.staging import stage_table, exclude_ids
from lotbook.llm.suffix_array import Matches, SuffixArray, append_sentinels
from lotbook.llm.words import NON_ALPHANUMERIC, split_words

_SCHEMA = """doc_id long, text_key long, n_words long,
    matches array<struct<start: long, length: long>>, item_ids array<string>"""

_MATCHED_WORD_COUNT = """aggregate(
    matches,
    struct(0L AS words, 0L AS reach),
    (seen, m) -> struct(
        seen.words + greatest(m.start + m.length - greatest(m.start, seen.reach), 0) AS words,
        greatest(m.start + m.length, seen.reach) AS reach),
    seen -> seen.words)"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20
) -> DataFrame:
    """Find the passages that documents share verbatim with ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    match is at least ``window`` consecutive words of one item, or all words of a shorter item.

    Returns ``doc_id``, ``n_words``, the maximal ``matches`` (zero-based start and length, in
    words), ``longest_match``, ``n_hit`` (words covered by any match), the matching ``item_ids``
    as sorted strings, and ``contaminated``. Null and empty texts on either side never match.
    Item ids are deduplicated; an item with a null id can match but is not listed. The output has
    one row per input row, including duplicates.

    A benchmark larger than ``block_bytes`` is split into blocks of about that size, each of which
    requires one pass over the documents.
    """
    first_block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)
    texts = select_texts(docs, xxhash64("text").alias("text_key"))
    results = _search(texts, _broadcast(first_block), window)
    if remaining_blocks:
        results = _merge_matches(
            results, _search_blocks(texts, remaining_blocks, window)
        )
    return results.selectExpr(
        "doc_id",
        "n_words",
        "matches",
        "coalesce(array_max(matches.length), 0) AS longest_match",
        f"{_MATCHED_WORD_COUNT} AS n_hit",
        "array_sort(array_distinct(array_compact(item_ids))) AS item_ids",
        "size(matches) > 0 AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated.

    The first benchmark block is applied as a row filter. Matches against the remaining blocks are
    removed by id, which also drops any other rows with the same id.
    """
    first_block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)
    if remaining_blocks:
        hits = _search_blocks(
            select_texts(docs, xxhash64("text").alias("text_key")),
            remaining_blocks,
            window,
        )
        docs = exclude_ids(
            docs, stage_table(hits.select("doc_id").distinct(), "contaminated")
        )
    broadcast_block = _broadcast(first_block)

    def compute_clean_masks(shards: Iterator[pa.Array]) -> Iterator[pa.BooleanArray]:
        items = _Items.of(broadcast_block.value, window)
        return (
            pc.equal(items.search_in(texts)["matches"].value_lengths(), 0)
            for texts in shards
        )

    return filter_by_text(docs, compute_clean_masks)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into one or more blocks of about ``block_bytes``."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = (
        items.selectExpr("sum(octet_length(concat_ws(' ', item_id, text)))").first()[0]
        or 0
    )
    n_blocks = total_bytes // block_bytes + 1
    return [
        items.where(f"pmod(xxhash64(item_id, text), {n_blocks}) = {i}")
        for i in range(n_blocks)
    ]


def _broadcast(block: DataFrame) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(block.toArrow())


def _search(texts: DataFrame, broadcast_block: Broadcast, window: int) -> DataFrame:
    def search_partition(shards: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        items = _Items.of(broadcast_block.value, window)
        for shard in shards:
            keys = {name: shard[name] for name in ("doc_id", "text_key")}
            yield keys | items.search_in(shard["text"])

    return map_partitions(texts, search_partition, _SCHEMA)


def _search_blocks(texts: DataFrame, blocks: list[DataFrame], window: int) -> DataFrame:
    """Return the matching rows for each of ``blocks``, broadcasting only one block at a time."""

    def stage_block_hits(block: DataFrame) -> DataFrame:
        broadcast_block = _broadcast(block)
        hits = stage_table(
            _search(texts, broadcast_block, window).where("size(matches) > 0"), "leaks"
        )
        broadcast_block.destroy()
        return hits.rows

    return reduce(DataFrame.union, map(stage_block_hits, blocks))


def _merge_matches(results: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge the ``hits`` from the remaining blocks into the first block's ``results``."""
    hits_by_doc = hits.groupBy(
        col("doc_id").alias("hit_id"), col("text_key").alias("hit_key")
    ).agg(
        flatten(collect_set("matches")).alias("more_matches"),
        flatten(collect_set("item_ids")).alias("more_ids"),
    )
    return results.join(
        hits_by_doc, expr("doc_id <=> hit_id AND text_key = hit_key"), "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "array_sort(array_union(matches, coalesce(more_matches, array()))) AS matches",
        "concat(item_ids, coalesce(more_ids, array())) AS item_ids",
    )


@dataclass(frozen=True)
class _Items:
    """Benchmark items as one word-code stream, with each position's item and min match length."""

    ids: pa.StringArray
    vocabulary: pa.StringArray
    stream: np.ndarray
    item: np.ndarray
    min_length: np.ndarray
    longest: int

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Items":
        words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        codes, vocabulary = factorize(words.tokens)
        stream, offsets = append_sentinels(codes, words.bounds)
        item_indices = offsets_to_row_indices(offsets)
        min_length = np.minimum(words.counts, window)[item_indices]
        ids = items["item_id"].combine_chunks()
        return cls(
            ids,
            vocabulary,
            stream,
            item_indices,
            min_length,
            words.counts.max(initial=1),
        )

    def search_in(self, texts: pa.Array) -> Columns:
        """Find the matches in a shard. Out-of-vocabulary words act as sentinels and never match."""
        words = split_words(texts, NON_ALPHANUMERIC)
        tokens, offsets = append_sentinels(
            words.codes_in(self.vocabulary), words.bounds
        )
        suffix_array = SuffixArray.build(tokens, self.longest)

        match_length = np.zeros(len(tokens), np.int64)
        row_item_pairs = [np.empty((2, 0), np.int64)]
        for matches in suffix_array.search(self.stream):
            meets_min_length = self.min_length[matches.starts] <= matches.length
            if meets_min_length.any():
                low, first_indices = np.unique(
                    matches.low[meets_min_length], return_index=True
                )
                suffix_indices = concat_ranges(
                    low, matches.high[meets_min_length][first_indices] - low
                )
                match_length[suffix_array.order[suffix_indices]] = matches.length
                row_item_pairs.append(
                    self._rows_and_items(matches, suffix_array, offsets)
                )

        row_indices, item_indices = np.unique(np.hstack(row_item_pairs), axis=1)
        return {
            "n_words": words.counts,
            "matches": _maximal_matches(match_length, offsets),
            "item_ids": to_list_array_by_row(
                self.ids.take(item_indices), row_indices, len(texts)
            ),
        }

    def _rows_and_items(
        self, matches: Matches, suffix_array: SuffixArray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return (document row, item) index pairs for matches of exactly the minimum length."""
        at_min_length = self.min_length[matches.starts] == matches.length
        item_ranges = np.stack(
            [
                self.item[matches.starts[at_min_length]],
                matches.low[at_min_length],
                matches.high[at_min_length],
            ]
        )
        item_indices, low, high = np.unique(item_ranges, axis=1)
        row_indices = find_row_indices(
            offsets, suffix_array.order[concat_ranges(low, high - low)]
        )
        return np.stack([row_indices, np.repeat(item_indices, high - low)])


def _maximal_matches(match_length: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each document's matches, excluding those contained in an earlier match."""
    starts = np.flatnonzero(match_length)
    starts = starts[
        run_start_mask(np.maximum.accumulate(starts + match_length[starts]))
    ]
    row_indices = find_row_indices(offsets, starts)
    matches = to_struct_array(
        start=starts - offsets[row_indices], length=match_length[starts]
    )
    return to_list_array_by_row(matches, row_indices, len(offsets) - 1)
