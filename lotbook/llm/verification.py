"""Exact comparison of shingle sets without materializing candidate pairs.

Every set is assigned to a size-bounded partition (``home``) that tends to co-locate similar sets.
A set probes each partition containing its candidates once, however many there are, and is compared
with all sets there through an inverted index. Tasks emit only the edges that merge components, or
each set's match count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr

from lotbook.llm.arrays import concat_ranges, offsets_to_row_indices
from lotbook.llm.pigeonhole import Similarity
from lotbook.llm.shards import Columns, map_groups
from lotbook.llm.shingles import numbered_shingles
from lotbook.llm.staging import Staged, stage_table


def assign_partitions(sets: Staged, target_bytes: int) -> Staged:
    """Assign ``sets`` (set_id, n_bytes, lowest) to partitions of about ``target_bytes``.

    ``sets.total`` must be in bytes. Sets with the same ``lowest`` shingle hash share a partition,
    or are salted across as few as needed. Returns ``set_id``, ``n_bytes`` and ``home``.
    """
    n_partitions = sets.total // target_bytes + 1
    partition_expr = f"pmod(xxhash64(lowest, part), {n_partitions}) AS home"
    salted = _salt_oversized_keys(
        sets.rows, _find_oversized_keys(sets, "lowest", target_bytes), "lowest"
    )
    return stage_table(salted.selectExpr("set_id", "n_bytes", partition_expr), "homes")


def verify_candidates(
    indexed: DataFrame,
    probes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    target_bytes: int,
) -> DataFrame:
    """Return edges that connect the components of every similar probe and indexed set.

    ``indexed`` and ``probes`` have ``set_id``, ``component`` and ``home``, the latter also
    ``n_bytes``; ``texts`` has ``set_id`` and ``text``. A partition with more than ``target_bytes``
    of probes is salted, and its indexed sets are replicated for each salt value.
    """
    input_df = _build_verification_input(indexed, probes, texts, target_bytes)
    return map_groups(
        input_df,
        ["home", "part"],
        lambda batch: _merge_components(batch, similarity),
        "node long, root long",
    )


def count_similar(
    indexed: DataFrame,
    probes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    target_bytes: int,
) -> DataFrame:
    """For each ``set_id`` that has similar sets, return the sum of their ``n_docs`` as ``n_similar``.

    Takes the same inputs as ``verify_candidates``, with every set as its own component. ``texts``
    also has each set's ``size`` and ``n_docs``.
    """
    input_df = _build_verification_input(indexed, probes, texts, target_bytes)
    counts = map_groups(
        input_df,
        ["home", "part"],
        lambda batch: _count(batch, similarity),
        "set_id long, n long",
    )
    return counts.groupBy("set_id").agg(F.sum("n").alias("n_similar"))


def _build_verification_input(
    indexed: DataFrame, probes: DataFrame, texts: DataFrame, target_bytes: int
) -> DataFrame:
    staged_probes = stage_table(probes, "visits", "n_bytes")
    oversized = _find_oversized_keys(staged_probes, "home", target_bytes)
    columns = ("set_id", "component", "home")
    salted = _salt_oversized_keys(staged_probes.rows, oversized, "home")
    probe_rows = salted.selectExpr(*columns, "part", "false AS is_host")
    replicated = indexed.join(oversized, "home", "left").selectExpr(
        *columns,
        "explode(sequence(0L, coalesce(n_parts, 1) - 1)) AS part",
        "true AS is_host",
    )
    return probe_rows.union(replicated).join(texts, "set_id").drop("set_id")


def _find_oversized_keys(sets: Staged, key: str, max_bytes: int) -> DataFrame:
    """Return the keys whose sets total more than ``max_bytes``, and the ``n_parts`` each needs."""
    parts = sets.rows.groupBy(key).agg(
        ceil(F.sum("n_bytes") / max_bytes).alias("n_parts")
    )
    return Staged(parts.where("n_parts > 1"), sets.total // max_bytes).side()


def _salt_oversized_keys(sets: DataFrame, oversized: DataFrame, key: str) -> DataFrame:
    salt = expr(f"pmod(xxhash64(set_id, {key}), coalesce(n_parts, 1))")
    return sets.join(oversized, key, "left").withColumn("part", salt)


def _find_similar_rows(
    batch: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's row index and the indices of similar indexed sets in other components."""
    sets = numbered_shingles(batch["text"], similarity.width)
    sizes = sets.sizes
    row_indices = offsets_to_row_indices(sets.bounds)
    is_indexed = batch["is_host"].to_numpy(zero_copy_only=False)
    labels, component = np.unique(batch["component"].to_numpy(), return_inverse=True)

    # Sort postings by shingle and component so that a probe can skip its own component.
    posting_mask = is_indexed[row_indices]
    keys = (
        sets.values[posting_mask] * len(labels) + component[row_indices[posting_mask]]
    )
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    postings = row_indices[posting_mask][sort_indices]

    for probe, shingles in enumerate(sets):
        if is_indexed[probe]:
            continue
        probe_component = component[probe]
        component_bounds = [0, probe_component, probe_component + 1, len(labels)]
        posting_bounds = np.searchsorted(
            keys, shingles[:, None] * len(labels) + component_bounds
        )
        starts, ends = posting_bounds.reshape(-1, 2).T
        overlap = np.bincount(postings[concat_ranges(starts, ends - starts)])
        hits = np.flatnonzero(overlap)
        yield probe, hits[similarity.holds(overlap[hits], sizes[hits], sizes[probe])]


def _count(batch: pa.RecordBatch, similarity: Similarity) -> Columns:
    """Count a match for both sets when the larger one is the probe, which happens exactly once."""
    ids, sizes, n_docs = (
        batch[name].to_numpy() for name in ("component", "size", "n_docs")
    )
    rank = np.argsort(np.lexsort([ids, sizes]))
    counts = np.zeros(len(ids), np.int64)
    for probe, matches in _find_similar_rows(batch, similarity):
        smaller_matches = matches[rank[matches] < rank[probe]]
        counts[probe] += n_docs[smaller_matches].sum()
        counts[smaller_matches] += n_docs[probe]
    return {"set_id": ids[counts > 0], "n": counts[counts > 0]}


def _merge_components(batch: pa.RecordBatch, similarity: Similarity) -> Columns:
    """Merge the components of each probe and the indexed sets that are similar to it."""
    labels, component = np.unique(batch["component"].to_numpy(), return_inverse=True)
    root = np.arange(len(labels))
    for probe, matches in _find_similar_rows(batch, similarity):
        roots_to_merge = np.unique(root[component[np.append(matches, probe)]])
        if len(roots_to_merge) > 1:
            root[np.isin(root, roots_to_merge)] = roots_to_merge[0]

    has_new_root = root != np.arange(len(labels))
    return {"node": labels[has_new_root], "root": labels[root[has_new_root]]}
