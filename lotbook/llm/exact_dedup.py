"""Exact deduplication with a two-pass Bloom filter, using only Spark SQL functions.

The first pass finds the bits set by more than one row; tasks pre-aggregate their rows into filter
words before the shuffle. The second pass tests each row against those bits. A row that does not
match is guaranteed to be unique and skips the shuffle. Only the remaining candidates are shuffled,
without their text, and compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
)

from lotbook.llm import bloom
from lotbook.llm.staging import Staged, stage_table, exclude_ids
from lotbook.llm.words import WHITESPACE

# In each duplicate group, the row that sorts first by this key is kept.
_KEEP_PRIORITY = (
    "struct(-n_chars AS brevity, doc_id IS NULL AS nameless, doc_id, row_key)"
)


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of ``text`` with ASCII whitespace removed, treating null as empty."""
    text = coalesce(text.cast("string"), lit(""))
    for char in WHITESPACE.decode():
        text = replace(text, lit(char))
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = bloom.MAX_WORDS
) -> DataFrame:
    """Group the documents by ``text_digest`` and select one row to keep per group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``n_chars``. The row with the most code points is kept, with ties broken by
    smallest id, nulls last. Exactly one row is kept even if rows are fully identical. Null, empty
    and whitespace-only texts form one group.

    At most ``max_filter_words`` words of the filter are broadcast. A larger filter is folded to
    that size, which sends more unique rows through the shuffle but does not affect the result.
    """
    digests = docs.select(
        col("doc_id").cast("long"),
        text_digest(col("text")).alias("text_sha256"),
        _n_chars(col("text")).alias("n_chars"),
        monotonically_increasing_id().alias("row_key"),
    )
    staged = stage_table(digests, "digests")
    candidates, non_candidates = build_duplicate_filter(staged, max_filter_words).split(
        staged.rows, "text_sha256"
    )
    unique_rows = non_candidates.selectExpr(
        "doc_id",
        "doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "text_sha256",
        "n_chars",
    )
    return unique_rows.unionByName(_resolve_duplicate_groups(candidates))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, even if ids are null or duplicated."""
    results = stage_table(find_exact_duplicates(docs), "copies").rows
    dropped_ids = stage_table(
        results.where("NOT kept").select("doc_id").distinct(), "dropped"
    )
    same_id = expr("doc_id <=> dropped_id")
    id_collisions = results.where("kept").join(
        dropped_ids.side("doc_id AS dropped_id"), same_id, "semi"
    )
    if id_collisions.isEmpty():
        return exclude_ids(docs, dropped_ids)

    # Some kept rows share an id with a dropped row, so they must be identified by their text.
    keyed_docs = docs.select(
        struct("*").alias("whole_row"),
        col("doc_id").alias("row_id"),
        text_digest(col("text")).alias("text_sha256"),
        _n_chars(col("text")).alias("n_chars"),
    )
    matched_docs = keyed_docs.join(id_collisions, ["text_sha256", "n_chars"]).where(
        "row_id <=> doc_id"
    )
    restored_docs = matched_docs.dropDuplicates(["text_sha256"]).select("whole_row.*")
    return exclude_ids(docs, dropped_ids).union(restored_docs)


def build_duplicate_filter(digests: Staged, max_words: int) -> bloom.BloomFilter:
    """Build a Bloom filter containing every duplicated ``text_sha256``, with few false positives."""
    n_words = bloom.optimal_num_words(digests.count)
    bit_mask = bloom.bit_mask("text_sha256")
    words = digests.rows.groupBy(
        expr(bloom.word_index("text_sha256", n_words)).alias("word")
    ).agg(
        expr(f"bit_or({bit_mask}) AS seen"),
        expr(f"bit_xor({bit_mask}) AS odd"),
        expr(f"count(*) * {bloom.BITS_PER_VALUE} AS times_set"),
    )
    # A bit set twice is in `seen` but not in `odd`. If the bits set once or twice do not add up to
    # `times_set`, some bit was set more than twice. It could be any of them, so keep all of `seen`.
    repeated_bits = (
        "IF(bit_count(odd) + 2 * bit_count(seen & ~odd) = times_set, seen & ~odd, seen)"
    )
    words = words.selectExpr("word", f"{repeated_bits} AS bits")
    n_folded = min(n_words, 1 << max_words.bit_length() - 1)
    folded = bloom.fold_filter(
        words.where(f"bit_count(bits) >= {bloom.BITS_PER_VALUE}"), n_folded
    )
    return bloom.BloomFilter(stage_table(folded, "bloom").rows, n_folded)


def _n_chars(text: Column) -> Column:
    return coalesce(length(text), lit(0)).cast("long")


def _resolve_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Select the row to keep in each candidate group, salting the groups to avoid data skew."""
    n_salts = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = candidates.selectExpr(
        "*", f"pmod(xxhash64(row_key), {n_salts}) AS salt", f"{_KEEP_PRIORITY} AS claim"
    )
    digest_window = Window.partitionBy("text_sha256")
    group_stats = salted.groupBy("text_sha256", "salt").agg(
        F.sum(count("*")).over(digest_window).alias("group_size"),
        F.min(F.min("claim")).over(digest_window).alias("best"),
    )
    return salted.join(group_stats, ["text_sha256", "salt"]).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "best.row_key = row_key AS kept",
        "text_sha256",
        "n_chars",
    )
