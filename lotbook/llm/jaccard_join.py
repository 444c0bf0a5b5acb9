"""Near-duplicate detection using an exact Jaccard self-join and connected components.

1. Group documents with identical word shingle sets.
2. Prune sets that have too many unique shingles to reach the threshold with any other set.
3. Index the remaining sets by partitioning the shingle hash space, and select the buckets each set
   probes (``pigeonhole``).
4. Compare sets in large buckets with only the bucket's most representative set. This merges a
   large cluster of near duplicates in linear time.
5. Verify all remaining pairs that share a bucket but not a component (``verification``).

The filters use 64-bit shingle hashes; links are verified against the original words.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from lotbook.llm.arrays import offsets_to_row_indices, row_sums
from lotbook.llm.components import connected_components
from lotbook.llm.exchange import Exchange, SlotEntries, packed_schema
from lotbook.llm.pigeonhole import Candidates, Similarity, find_candidates
from lotbook.llm.shards import Columns, map_groups, map_shards, select_texts
from lotbook.llm.shingles import ShingleSets, hashed_shingles
from lotbook.llm.staging import Staged, filter_by_ids, stage_table, exclude_ids
from lotbook.llm.verification import assign_partitions, count_similar, verify_candidates

_LARGE_BUCKET_THRESHOLD = 8
_BYTES_PER_SET = 256


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    home_bytes: int = 2 << 20,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and a near-duplicate ``component_id`` for each input row.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``threshold``. ``component_id`` is the minimum ID in a document's connected component,
    including its own. Results are exact: no link is missed or estimated. Null and blank texts have
    no shingles and are never linked. Rows with a null or duplicate ID are linked by text like any
    other row, and a component with only null IDs has a null ``component_id``.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row. This
    compares all candidates, so its cost is quadratic in a cluster's number of distinct sets.

    Each task compares roughly ``2 * home_bytes`` bytes of text at a time.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    similarity = Similarity(width, Fraction(threshold).limit_denominator(10_000))
    texts = select_texts(docs)
    fingerprints = stage_table(
        _fingerprint_docs(texts, similarity), "members", "n_counted"
    )
    sets = _assign_set_ids(
        filter_by_ids(texts, _find_candidate_ids(texts, fingerprints, similarity)),
        width,
    )

    n_shingles = sets.rows.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = find_candidates(
        sets.rows.select("set_id", "text"), n_shingles, similarity
    )
    search = _LinkSearch(
        sets, assign_partitions(sets, home_bytes), candidates, similarity, home_bytes
    )
    initial_components = connected_components(search.links_to_typical_sets())
    components = connected_components(
        initial_components.rows.union(search.links_across(initial_components))
    )

    labels = stage_table(
        _assign_component_ids(fingerprints.rows, sets, components), "labels"
    )
    labelled = labels.attach_to(fingerprints.rows, ["digest"], "left")
    columns = ["doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"]
    if count_links:
        labelled = search.link_counts(fingerprints.rows).attach_to(
            labelled, ["digest"], "left"
        )
        columns.append("coalesce(n_links, 0) AS n_links")
    return labelled.selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the minimum ID in each component. Rows sharing an ID are kept or dropped together."""
    duplicates = find_near_duplicates(docs, threshold, width).where(
        "NOT doc_id <=> component_id"
    )
    return exclude_ids(
        docs, stage_table(duplicates.select("doc_id"), "near-duplicates")
    )


def _digests(sets: ShingleSets) -> list[bytes | None]:
    return [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets
    ]


def _set_checksums(sets: ShingleSets) -> np.ndarray:
    return row_sums(sets.values.view(np.int64), sets.bounds)


def _is_sampled(sets: ShingleSets, similarity: Similarity) -> np.ndarray:
    """Return a mask that samples shingles by hash, at a rate somewhat above ``1 - threshold``."""
    sample_rate = min(1, (1 - similarity.threshold) * Fraction(3, 2))
    return sets.values <= np.uint64(int(sample_rate * np.iinfo(np.uint64).max))


def _fingerprint_docs(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's shingle counts and digests. An empty set has a null ``digest``."""

    def fingerprint(shard: pa.RecordBatch) -> Columns:
        sets = hashed_shingles(shard["text"], similarity.width)
        return {
            "doc_id": shard["doc_id"],
            "n_shingles": sets.sizes,
            "n_counted": row_sums(_is_sampled(sets, similarity), sets.bounds),
            "digest": _digests(sets),
            "short_digest": _set_checksums(sets),
        }

    schema = (
        "doc_id long, n_shingles long, n_counted long, digest binary, short_digest long"
    )
    return map_shards(texts, fingerprint, schema)


def _group_identical_sets(fingerprints: DataFrame) -> DataFrame:
    """Return each distinct set with its minimum ``doc_id`` and its row count, ``n_docs``."""
    sets = fingerprints.where("digest IS NOT NULL").groupBy(
        *fingerprints.drop("doc_id").columns
    )
    return sets.agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_docs"))


def _find_candidate_ids(
    texts: DataFrame, fingerprints: Staged, similarity: Similarity
) -> Staged:
    """Return the minimum ``doc_id`` of each set that may be similar to a different set.

    A set must share at least a ``threshold`` fraction of its shingles with any match. The sampled
    shingles are enough to prove that too many are unique to it. Uncertain shingles are treated as
    shared, which can add candidates but never prunes a true match.
    """
    exchange = Exchange(fingerprints.total)

    def pack_sampled_shingles(shard: pa.RecordBatch) -> Columns:
        sets = hashed_shingles(shard["text"], similarity.width)
        sampled = np.flatnonzero(_is_sampled(sets, similarity))
        checksums = _set_checksums(sets)[offsets_to_row_indices(sets.bounds)[sampled]]
        return exchange.pack_meeting(
            sets.values[sampled].view(np.int64), {"owner": checksums}
        )

    def count_shared(slot: pa.RecordBatch) -> Columns:
        grouped = SlotEntries(slot)
        checksums = grouped.entries["owner"]
        is_shared = grouped.per_key(np.minimum, checksums) < grouped.per_key(
            np.maximum, checksums
        )
        unique_checksums, counts = np.unique(
            checksums[is_shared | (grouped.crowd > 0)], return_counts=True
        )
        return {"short_digest": unique_checksums, "n": counts}

    packed = map_shards(
        texts,
        pack_sampled_shingles,
        packed_schema(key="long", crowd="float", owner="long"),
    )
    shared = map_groups(packed, ["slot"], count_shared, "short_digest long, n long")
    shared = shared.groupBy("short_digest").agg(
        F.sum("n").alias("shared_in_all_copies")
    )
    n_unique = "(n_counted - coalesce(shared_in_all_copies, 0) DIV n_docs)"
    numerator, denominator = similarity.threshold.as_integer_ratio()
    set_stats = _group_identical_sets(fingerprints.rows).join(
        shared, "short_digest", "left"
    )
    candidates = set_stats.where(
        f"{denominator} * (n_shingles - {n_unique}) >= {numerator} * n_shingles"
    )
    return stage_table(candidates.select("doc_id"), "open-ids")


def _assign_set_ids(texts: DataFrame, width: int) -> Staged:
    """Stage each non-empty set with a ``set_id`` and its text. ``total`` sums ``n_bytes``."""

    def fingerprint(shard: pa.RecordBatch) -> Columns:
        sets = hashed_shingles(shard["text"], width)
        return {
            "text": shard["text"],
            "n_shingles": sets.sizes,
            "digest": _digests(sets),
            "lowest": np.append(sets.values.view(np.int64), 0)[sets.bounds[:-1]],
        }

    schema = "text string, n_shingles long, digest binary, lowest long"
    sets = map_shards(texts.select("text"), fingerprint, schema).where(
        "digest IS NOT NULL"
    )
    sets_with_ids = sets.selectExpr(
        "monotonically_increasing_id() AS set_id",
        "*",
        f"octet_length(text) + {_BYTES_PER_SET}L AS n_bytes",
    )
    return stage_table(sets_with_ids, "sets", "n_bytes")


@dataclass(frozen=True)
class _LinkSearch:
    """Two-pass candidate verification that finds links between components of sets."""

    sets: Staged
    homes: Staged
    candidates: Candidates
    similarity: Similarity
    home_bytes: int

    def links_to_typical_sets(self) -> DataFrame:
        """Compare each set with the most popular set that probes one of the same large buckets."""
        probes = self.candidates.probes.where(f"cost >= {_LARGE_BUCKET_THRESHOLD}")
        leaders = probes.groupBy("bucket").agg(
            expr("max(struct(popularity, set_id)) AS leader")
        )
        assignments = (
            stage_table(leaders, "leaders")
            .attach_to(probes, ["bucket"])
            .groupBy("set_id")
            .agg(expr("max(leader).set_id AS host"))
            .where("host != set_id")
        )
        assignments = stage_table(assignments, "choices")
        if not assignments.count:
            return assignments.rows
        target_partitions = self.homes.side("set_id AS host", "home")
        targets = (
            assignments.rows.select("host").distinct().join(target_partitions, "host")
        )
        queries = assignments.rows.join(self.homes.side("set_id", "n_bytes"), "set_id")
        return self._verify(
            targets.selectExpr("host AS set_id", "host AS component", "home"),
            Staged(targets, self.homes.count)
            .attach_to(queries, ["host"])
            .selectExpr("set_id", "set_id AS component", "home", "n_bytes"),
        )

    def links_across(self, components: Staged) -> DataFrame:
        """Verify all candidate pairs that span different ``components``."""
        return self._verify(*self._hosts_and_visits(components))

    def link_counts(self, fingerprints: DataFrame) -> Staged:
        """Return ``n_links`` for each linked ``digest``, counting exact and near duplicates."""
        doc_counts = _group_identical_sets(fingerprints).selectExpr(
            "digest", "n_shingles AS size", "n_docs"
        )
        # Null or duplicate document IDs can cause the same set to appear more than once.
        canonical_sets = self.sets.rows.groupBy("digest").agg(
            F.min("set_id").alias("set_id")
        )
        weights = stage_table(canonical_sets.join(doc_counts, "digest"), "weights")
        texts = self.sets.rows.select("set_id", "text").join(
            weights.side("set_id", "size", "n_docs"), "set_id"
        )
        empty_components = Staged(
            weights.rows.selectExpr("set_id AS node", "set_id AS root").limit(0), 0
        )
        targets, queries = self._hosts_and_visits(empty_components)
        similar = count_similar(
            targets, queries, texts, self.similarity, self.home_bytes
        )
        similar = similar.join(weights.side("set_id", "digest"), "set_id")
        counts = doc_counts.join(similar, "digest", "left").selectExpr(
            "digest", "n_docs - 1 + coalesce(n_similar, 0) AS n_links"
        )
        return stage_table(counts.where("n_links > 0"), "link-counts")

    def _hosts_and_visits(self, components: Staged) -> tuple[DataFrame, DataFrame]:
        """Route each set to every partition where a bucket it probes contains another component."""
        assignments = self.homes.rows.join(
            components.side("node AS set_id", "root"), "set_id", "left"
        )
        assignments = Staged(
            assignments.withColumn("component", coalesce("root", "set_id")),
            self.homes.count,
        )
        probes = self.candidates.probes.select("set_id", "bucket").join(
            assignments.side("set_id", "component", "n_bytes"), "set_id"
        )
        postings = self.candidates.postings.join(
            assignments.side("set_id", "component", "home"), "set_id"
        )

        # Pre-aggregate both sides so that a single-component bucket yields one row per partition.
        probe_components = probes.select("bucket", "component").distinct()
        bucket_partitions = postings.groupBy("bucket", "home").agg(
            expr("IF(min(component) = max(component), min(component), NULL) AS only")
        )
        routes = stage_table(bucket_partitions, "places").attach_to(
            probe_components, ["bucket"]
        )
        routes = stage_table(
            routes.where("NOT only <=> component").drop("only"), "routes"
        )

        queries = routes.attach_to(probes, ["bucket", "component"]).drop("bucket")
        probed_buckets = Staged(
            routes.rows.select("bucket", "home").distinct(), routes.count
        )
        targets = probed_buckets.attach_to(postings, ["bucket", "home"]).drop("bucket")
        return targets.distinct(), queries.distinct()

    def _verify(self, targets: DataFrame, queries: DataFrame) -> DataFrame:
        texts = self.sets.rows.select("set_id", "text")
        return verify_candidates(
            targets, queries, texts, self.similarity, self.home_bytes
        )


def _assign_component_ids(
    fingerprints: DataFrame, sets: Staged, components: Staged
) -> DataFrame:
    """Return the ``component_id`` for each ``digest`` that has exact or near duplicates."""
    roots = components.rows.selectExpr("root AS node", "root").distinct()
    set_roots = components.rows.union(roots).toDF("set_id", "root")
    digest_roots = (
        sets.rows.join(set_roots, "set_id").select("digest", "root").distinct()
    )
    groups = _group_identical_sets(fingerprints.select("doc_id", "digest")).join(
        digest_roots, "digest", "left"
    )
    groups = groups.where("n_docs > 1 OR root IS NOT NULL").select(
        "digest", "doc_id", "root"
    )
    groups = stage_table(groups, "classes")
    min_ids = groups.rows.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return (
        Staged(min_ids, groups.count)
        .attach_to(groups.rows, ["root"], "left")
        .selectExpr("digest", "coalesce(smallest, doc_id) AS component_id")
    )
