"""Partition-based candidate filter for the Jaccard join.

Sets of similar size are grouped into bands, and each band hashes shingles into a fixed number of
segments. Two similar sets differ in at most ``d`` shingles. If a probe budget of ``d + 1`` units is
split so that each segment gets 0, 1 or 2, then by the pigeonhole principle some segment has fewer
differences than units. A set therefore only needs to probe for identical subsets in its one-unit
segments, and also for subsets with one shingle added or removed in its two-unit segments. Each set
allocates its budget to the segments with the shortest posting lists.

See Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins",
PVLDB 9(4), 2015.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    mix64,
)
from lotbook.llm.exchange import Exchange, SlotEntries, packed_schema, unpack
from lotbook.llm.shards import Columns, map_groups, map_partitions
from lotbook.llm.shingles import ShingleSets, hashed_shingles
from lotbook.llm.staging import stage_table

# Sentinel segment for a set's entries in a higher band, which exist only for larger sets to probe.
_PROBE_ONLY = -1


@dataclass(frozen=True)
class Similarity:
    """Similarity predicate on sets of ``width``-word shingles: Jaccard index >= ``threshold``."""

    width: int
    threshold: Fraction

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can be similar to a set of ``size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * denominator // numerator

    def units(self, size: np.ndarray) -> np.ndarray:
        """Return the probe budget: 1 + the max symmetric difference to a similar, no larger set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return 2 * size * (denominator - numerator) // (denominator + numerator) + 1

    def segments(self, band: np.ndarray) -> np.ndarray:
        """Return a segment count that leaves even the band's largest set a third of units spare."""
        return self.units((2 << band) - 1) * 3 // 4 + 1

    def spare_units(self, size: np.ndarray) -> np.ndarray:
        """Return how many of the available units (two per segment) a set can leave unallocated."""
        return 2 * self.segments(size_band(size)) - self.units(size)


def size_band(size: np.ndarray) -> np.ndarray:
    """Return the band ``b`` of each size, such that ``2 ** b <= size < 2 ** (b + 1)``."""
    return np.frexp(size)[1].astype(np.int64) - 1


@dataclass(frozen=True)
class Candidates:
    """The ``probes`` and ``postings`` that are joined to generate candidate pairs.

    For any two similar sets, one probes a bucket in which the other has a posting. Both tables have
    ``set_id`` and ``bucket``. Probes also have ``cost`` (the bucket size) and ``popularity`` (how
    often the set's subsets occur in other sets).
    """

    probes: DataFrame
    postings: DataFrame


def find_candidates(
    sets: DataFrame, n_shingles: int, similarity: Similarity
) -> Candidates:
    """Index ``sets`` (set_id, text), with ``n_shingles`` in total, and select the buckets to probe.

    Entries are shuffled twice: by signature to compute posting list lengths, then by set to
    allocate the probe budget.
    """
    exchange = Exchange(2 * n_shingles)

    def build_index(shards: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in shards:
            shingles = hashed_shingles(shard["text"], similarity.width)
            for signatures, entries in _generate_index_entries(
                shard["set_id"].to_numpy(), shingles, similarity
            ):
                yield exchange.pack_meeting(signatures, entries)

    def match_entries(slot: pa.RecordBatch) -> Columns:
        matched = _with_posting_lists(SlotEntries(slot))
        return exchange.pack(matched["set_id"], matched)

    entry_cols = {
        "set_id": "long",
        "segment": "int",
        "shortened": "boolean",
        "spare_units": "int",
    }
    list_cols = {
        "whole_bucket": "long",
        "short_bucket": "long",
        "n_whole": "float",
        "n_short": "float",
    }
    entries = map_partitions(
        sets, build_index, packed_schema(key="long", crowd="float", **entry_cols)
    )
    matched = map_groups(
        entries, ["slot"], match_entries, packed_schema(**entry_cols, **list_cols)
    )
    schema = "set_id long, bucket long, cost float, popularity double"
    buckets = stage_table(
        map_groups(matched, ["slot"], _allocate_buckets, schema), "buckets"
    ).rows
    return Candidates(
        buckets.where("cost > 0"), buckets.where("cost = 0").select("set_id", "bucket")
    )


def _generate_index_entries(
    set_ids: np.ndarray, sets: ShingleSets, similarity: Similarity
) -> Iterator[tuple[np.ndarray, Columns]]:
    """Yield signatures and entries for each set's own band, then for higher bands it may match.

    A subset's signature is the sum of its shingles plus a seed for its band and segment, so
    removing one shingle to produce a ``shortened`` entry takes a single subtraction.
    """
    own_band = size_band(sets.sizes)
    max_band = size_band(similarity.largest_partner(sets.sizes))
    for band_offset in range((max_band - own_band).max() + 1):
        rows = np.flatnonzero(own_band + band_offset <= max_band)
        band = own_band[rows] + band_offset
        sizes = sets.sizes[rows]
        n_segments = similarity.segments(band)
        offsets = lengths_to_offsets(n_segments)
        set_idx = offsets_to_row_indices(offsets)
        segment = np.arange(offsets[-1]) - offsets[set_idx]

        shingles = sets.values[concat_ranges(sets.bounds[rows], sizes)]
        shingle_segment = shingles % np.repeat(n_segments, sizes).astype(np.uint64)
        subset_idx = np.repeat(offsets[:-1], sizes) + shingle_segment.astype(np.int64)
        full_sigs = mix64((band[set_idx] + 1 << 48) + segment)
        np.add.at(full_sigs, subset_idx, shingles)

        source_idx = np.concatenate([np.arange(len(full_sigs)), subset_idx])
        signatures = np.concatenate([full_sigs, full_sigs[subset_idx] - shingles]).view(
            np.int64
        )
        yield signatures, {
            "set_id": set_ids[rows][set_idx[source_idx]],
            "segment": np.where(band_offset, _PROBE_ONLY, segment).astype(np.int32)[
                source_idx
            ],
            "shortened": np.arange(len(source_idx)) >= len(full_sigs),
            "spare_units": similarity.spare_units(sizes).astype(np.int32)[
                set_idx[source_idx]
            ],
        }


def _with_posting_lists(slot_entries: SlotEntries) -> Columns:
    """Return entries that match another entry, with the ids and lengths of their posting lists.

    Each signature has one list for full subsets and one for shortened subsets. Two shortened
    entries imply two differences, so a match requires a full subset. When all members of a list are
    known, its id is a hash of them, so the many lists shared by the same sets collapse into one
    bucket.
    """
    entries = slot_entries.entries
    hot_key_count = slot_entries.crowd
    member_hash = mix64(entries["set_id"] + 1).view(np.int64)
    lists = {}
    for kind, mask in (
        ("whole", ~entries["shortened"]),
        ("short", entries["shortened"]),
    ):
        signature_bucket = entries["key"] + (kind == "short")
        member_bucket = slot_entries.per_key(np.add, member_hash * mask)
        lists[f"{kind}_bucket"] = np.where(
            hot_key_count > 0, signature_bucket, member_bucket
        )
        lists[f"n_{kind}"] = (
            slot_entries.per_key(np.add, mask.astype(np.float32)) + hot_key_count
        )
    matches = np.flatnonzero(
        (lists["n_whole"] > 0) & (lists["n_whole"] + lists["n_short"] > 1)
    )
    return {
        name: values[matches]
        for name, values in (entries | lists).items()
        if name != "key"
    }


def _allocate_buckets(slot: pa.RecordBatch) -> Columns:
    """Return each set's distinct posting buckets (zero ``cost``) and probe buckets."""
    entries = unpack(slot)
    set_ids, set_idx = np.unique(entries["set_id"], return_inverse=True)
    is_shortened = entries["shortened"]
    is_own_band = entries["segment"] != _PROBE_ONLY
    first_cost = np.where(is_own_band & ~is_shortened, entries["n_whole"] - 1, 0)
    second_cost = is_own_band * np.where(
        is_shortened, entries["n_whole"], entries["n_short"]
    )
    costs = (first_cost, second_cost)
    allocated = _allocate_probe_budget(
        set_idx, entries["segment"], entries["spare_units"], *costs
    )

    own_bucket = np.where(
        is_shortened, entries["short_bucket"], entries["whole_bucket"]
    )
    other_bucket = np.where(
        is_shortened, entries["whole_bucket"], entries["short_bucket"]
    )
    cost = np.stack(
        [
            np.zeros_like(first_cost),
            first_cost * allocated[0],
            second_cost * allocated[1],
        ]
    )
    mask = (cost > 0) | [[True], [False], [False]]
    bucket = np.stack([own_bucket, own_bucket, other_bucket])[mask]
    cost = cost[mask]
    row_set_idx = np.broadcast_to(set_idx, mask.shape)[mask]

    order = np.lexsort([bucket, 2 * row_set_idx + (cost > 0)])
    unique_idx = order[
        run_start_mask(bucket[order])
        | run_start_mask((2 * row_set_idx + (cost > 0))[order])
    ]
    return {
        "set_id": set_ids[row_set_idx[unique_idx]],
        "bucket": bucket[unique_idx],
        "cost": cost[unique_idx],
        "popularity": np.bincount(set_idx, first_cost)[row_set_idx[unique_idx]],
    }


def _allocate_probe_budget(
    set_idx: np.ndarray,
    segment: np.ndarray,
    spare_units: np.ndarray,
    *costs: np.ndarray,
) -> np.ndarray:
    """Return two masks: whether each entry's segment is allocated its first and its second unit.

    Each set skips its most expensive units. Units whose posting lists contain no other set are free
    and have no entries here. A second unit requires the first, so it never costs less than that.
    """
    segment_keys = (set_idx << 32) + segment
    _, first_entry, inverse = np.unique(
        segment_keys, return_index=True, return_inverse=True
    )
    unit_costs = np.maximum.accumulate(
        [np.bincount(inverse, cost) for cost in costs]
    ).ravel()
    unit_set_idx = np.tile(set_idx[first_entry], 2)
    is_first_unit = np.arange(len(unit_costs)) < len(first_entry)
    order = np.lexsort([is_first_unit, -unit_costs, unit_set_idx])
    sorted_set_idx = unit_set_idx[order]
    cost_rank = np.empty(len(unit_costs), np.int64)
    cost_rank[order] = np.arange(len(unit_costs)) - np.searchsorted(
        sorted_set_idx, sorted_set_idx
    )
    return (cost_rank.reshape(2, -1) >= spare_units[first_entry])[:, inverse]
