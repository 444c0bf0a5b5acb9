"""Exact and fuzzy line deduplication using only Spark SQL functions.

Each line is split into ``max_edits + 1`` segments, so any near duplicate contains at least one of
them unchanged, close to its original position. Lines are indexed by segment and length, and probe
the index with the few substrings that could match such a segment. See Li, Deng, Wang and Feng,
"Pass-Join: A Partition-based Method for Similarity Joins", PVLDB 5(3), 2011.

The first join uses hashes only. Text is shuffled and verified only for lines that have a candidate
match.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    count,
    expr,
    split,
    xxhash64,
)

from lotbook.llm.edit_distance import banded_edit_distance
from lotbook.llm.shards import select_texts
from lotbook.llm.staging import Staged, skew_join, stage_table

_FIRST_OCCURRENCE = "min(struct(place, line_id)) AS first_use"

# An array of this many line numbers is about the size of one narrow row.
_LINES_PER_ROW = 8


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 10,
    min_near_chars: int = 20,
    pairs_per_task: int = 4_000_000,
) -> DataFrame:
    """Remove lines that are identical to, or within ``max_edits`` of, an earlier corpus line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position. Lines
    shorter than ``min_chars`` code points are always kept, and fuzzy matching applies only to lines
    of at least ``min_near_chars``. An earlier line counts as a match even if it is also removed.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` (before removal),
    ``n_removed`` and ``removed_lines`` (zero-based). Null text is treated as empty, and empty text
    has no lines. Rows with the same ID and text count as one document and get the same result;
    different texts with the same ID are ordered by hash.

    Buckets with more than ``pairs_per_task`` comparisons are salted across multiple tasks.
    """
    if min_near_chars <= max_edits:
        raise ValueError("min_near_chars must exceed max_edits")
    scheme = _SignatureScheme(max_edits, min_near_chars)
    texts = select_texts(docs, xxhash64("text").alias("text_key"))
    signatures = _compute_line_signatures(texts, max(min_chars, 1), scheme)
    counts = signatures.groupBy("digest").agg(
        count("*").alias("uses"), expr(_FIRST_OCCURRENCE)
    )
    exact_duplicates = stage_table(
        counts.where("uses > 1").drop("uses"), "repeated-lines"
    )
    lines = exact_duplicates.attach_to(signatures, ["digest"], "left")

    distinct_lines = lines.where("(first_use.line_id = line_id) IS NOT FALSE")
    candidates = _with_texts(_find_candidate_lines(distinct_lines), texts)
    near_duplicates = _find_near_duplicate_lines(candidates, scheme, pairs_per_task)
    flagged = near_duplicates.attach_to(
        lines.select("digest", "place", "first_use"), ["digest"], "left"
    )
    duplicates = flagged.where("is_echo OR place != first_use.place")
    return _remove_lines(texts, duplicates.select("place.*"))


@dataclass(frozen=True)
class _SignatureScheme:
    """Builds SQL signature expressions from ``line`` and its length in code points, ``n``."""

    max_edits: int
    min_chars: int

    def segments(self) -> list[str]:
        """Return the segment signatures used to index the line."""
        return [self._signature(0, segment, 0) for segment in range(self.max_edits + 1)]

    def substrings(self, length_diffs: range) -> list[str]:
        """Return the extra probe signatures that find lines shorter by any of ``length_diffs``.

        It is enough to match a segment ``i`` with at most ``i`` edits before it and the rest after
        it, which bounds how far that segment can shift.
        """
        k = self.max_edits
        return [
            self._signature(length_diff, segment, shift)
            for length_diff in length_diffs
            for segment in range(k + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= k - segment
            and (length_diff, shift) != (0, 0)
        ]

    def _signature(self, length_diff: int, segment: int, shift: int) -> str:
        length = f"(CAST(n AS BIGINT) - {length_diff})"
        n_segments = self.max_edits + 1
        start, end = (
            f"{length} * {i} DIV {n_segments}" for i in (segment, segment + 1)
        )
        text = f"substr(line, CAST({start} + {shift + 1} AS INT), CAST({end} - {start} AS INT))"
        return f"xxhash64({length}, {segment}, {text})"


def _array(signatures: list[str]) -> str:
    return f"CAST(array({', '.join(signatures)}) AS ARRAY<BIGINT>)"


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per ``line``, with its corpus position ``place`` and its length ``n``."""
    lines = texts.selectExpr("*", r"posexplode(split(text, '\n')) AS (line_no, line)")
    return lines.selectExpr(
        "struct(doc_id, text_key, line_no) AS place", "line", "length(line) n"
    )


def _compute_line_signatures(
    texts: DataFrame, min_chars: int, scheme: _SignatureScheme
) -> DataFrame:
    """Return the ID, position, digest and signatures of each eligible line, without its text."""
    probe_signatures = scheme.substrings(range(scheme.max_edits + 1))
    signatures = (
        _explode_lines(texts)
        .where(f"n >= {min_chars}")
        .selectExpr(
            "monotonically_increasing_id() AS line_id",
            "place",
            "substr(unhex(sha2(line, 256)), 1, 16) AS digest",
            f"IF(n >= {scheme.min_chars}, {_array(scheme.segments())}, NULL) AS segments",
            f"IF(n >= {scheme.min_chars}, {_array(probe_signatures)}, NULL) AS substrings",
        )
    )
    return stage_table(signatures, "lines").rows


def _find_candidate_lines(lines: DataFrame) -> Staged:
    """Find the lines on either side of a signature match, without materializing all pairs.

    The index has one row per signature. Lines that share a signature each match it with their own
    probe, so a probe only needs to report the indexed line when the signature is unique to it.
    """
    index = (
        lines.selectExpr("line_id", "explode(segments) AS signature")
        .groupBy("signature")
        .agg(F.min("line_id").alias("holder"), count("*").alias("n_holders"))
    )
    probes = lines.selectExpr(
        "line_id", "explode(concat(segments, substrings)) AS signature"
    )
    matches = skew_join(probes, index, ["signature"]).where(
        "n_holders > 1 OR holder != line_id"
    )
    ids = matches.selectExpr("explode(array(line_id, holder)) AS line_id").distinct()
    return stage_table(
        lines.join(ids, "line_id").select("line_id", "place", "digest"), "suspects"
    )


def _parity_bitmap(items: str) -> str:
    """Build SQL for a 64-bit bitmap where a bit is set if an odd number of ``items`` hash to it."""
    return f"aggregate({items}, 0L, (bits, item) -> bits ^ shiftleft(1L, item & 63))"


def _with_texts(candidates: Staged, texts: DataFrame) -> DataFrame:
    """Add each candidate line's text and the parity bitmaps of its characters and bigrams."""
    candidate_docs = texts.join(
        candidates.side("place.text_key"), "text_key", "left_semi"
    )
    lines = _explode_lines(candidate_docs).join(candidates.side(), "place")
    with_chars = lines.dropDuplicates(["line_id"]).withColumn(
        "letters", split("line", "")
    )
    bigram_hashes = "transform(letters, (c, i) -> hash(c, get(letters, i + 1)))"
    with_bitmaps = with_chars.selectExpr(
        "line_id",
        "place",
        "digest",
        "line",
        "n",
        f"{_parity_bitmap('transform(letters, c -> ascii(c))')} AS singles",
        f"{_parity_bitmap(bigram_hashes)} AS pairs",
    )
    return stage_table(with_bitmaps, "suspect-texts").rows


def _find_near_duplicate_lines(
    candidates: DataFrame, scheme: _SignatureScheme, pairs_per_task: int
) -> Staged:
    """Return ``digest`` and ``is_echo`` for each candidate within ``max_edits`` of an earlier line.

    One match is enough, so each candidate is first compared with the earliest line in each of its
    buckets. This resolves a large cluster of near duplicates in linear time. Only unmatched
    candidates are then compared with all earlier lines in those buckets.
    """
    k = scheme.max_edits
    sketch = "struct(place, line_id, singles, pairs)"
    signatures = scheme.segments() + scheme.substrings(range(-k, k + 1))

    def build_probes(lines: DataFrame) -> DataFrame:
        return lines.selectExpr(
            f"{sketch} AS later", f"explode({_array(signatures)}) AS signature"
        )

    index = candidates.selectExpr(
        f"{sketch} AS earlier", f"explode({_array(scheme.segments())}) AS signature"
    )
    buckets = stage_table(
        index.groupBy("signature").agg(
            F.min("earlier").alias("earlier"), count("*").alias("n")
        ),
        "line-buckets",
    )
    initial_matches = _verify_candidate_pairs(
        buckets.attach_to(build_probes(candidates), ["signature"]), candidates, k
    )

    n_tasks = f"ceil(pow(n, 2) / {pairs_per_task}) AS n_tasks"
    skewed_buckets = buckets.rows.selectExpr("signature", n_tasks).where("n_tasks > 1")
    skewed_buckets = stage_table(skewed_buckets, "crowded-buckets").side()
    salted_probes = (
        build_probes(
            candidates.join(initial_matches.side("line_id"), "line_id", "left_anti")
        )
        .join(skewed_buckets, "signature", "left")
        .selectExpr(
            "signature", "later", "pmod(hash(later.line_id), nvl(n_tasks, 1)) AS task"
        )
    )
    replicated_index = index.join(skewed_buckets, "signature", "left").selectExpr(
        "signature", "earlier", "explode(sequence(0L, nvl(n_tasks, 1) - 1)) AS task"
    )
    remaining_matches = _verify_candidate_pairs(
        salted_probes.join(replicated_index, ["signature", "task"]), candidates, k
    )
    near_duplicates = initial_matches.rows.union(remaining_matches.rows).selectExpr(
        "digest", "true AS is_echo"
    )
    return Staged(near_duplicates, initial_matches.count + remaining_matches.count)


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, max_edits: int
) -> Staged:
    """Return the ``later`` lines that are within ``max_edits`` of a paired ``earlier`` line.

    One edit flips at most two character parity bits and four bigram parity bits. This filter is
    pushed into the join that produces ``pairs``, so pairs that only share a segment are pruned
    before they are materialized.
    """
    filtered_pairs = pairs.where(f"""earlier.place < later.place
        AND bit_count(earlier.singles ^ later.singles) <= {2 * max_edits}
        AND bit_count(earlier.pairs ^ later.pairs) <= {4 * max_edits}""")
    ids = filtered_pairs.selectExpr(
        "later.line_id", "earlier.line_id AS model_id"
    ).distinct()
    references = candidates.selectExpr("line_id AS model_id", "line AS model")
    with_references = skew_join(
        stage_table(ids, "line-pairs").rows, references, ["model_id"]
    )
    text_pairs = with_references.join(
        candidates.select("line_id", "digest", "line"), "line_id"
    )
    matches = text_pairs.where(
        f"{banded_edit_distance('line', 'model', max_edits)} <= {max_edits}"
    )
    return stage_table(matches.select("line_id", "digest").distinct(), "near-copies")


def _remove_lines(texts: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    removals_by_doc = lines_to_remove.groupBy(
        col("doc_id").alias("removed_id"), col("text_key").alias("removed_key")
    ).agg(array_sort(collect_set("line_no")).alias("gone"))
    staged = stage_table(removals_by_doc, "removed-lines", "size(gone)")
    removals = Staged(staged.rows, staged.count + staged.total // _LINES_PER_ROW).side()
    joined = texts.join(
        removals, expr("doc_id <=> removed_id AND text_key = removed_key"), "left"
    )
    kept_indices = "array_except(transform(lines, (line, i) -> i), gone)"
    n_newlines = r"octet_length(text) - octet_length(replace(text, '\n'))"
    return joined.selectExpr(
        "*", r"IF(gone IS NULL, NULL, split(text, '\n')) AS lines"
    ).selectExpr(
        "doc_id",
        rf"coalesce(array_join(transform({kept_indices}, i -> lines[i]), '\n'), text) AS text",
        f"IF(text = '', 0, {n_newlines} + 1L) AS n_lines",
        "coalesce(array_size(gone), 0L) AS n_removed",
        "coalesce(gone, array()) AS removed_lines",
    )
