"""Predefined corpus jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lotbook.llm import bpe
from lotbook.llm.decontamination import find_contamination
from lotbook.llm.exact_dedup import find_exact_duplicates
from lotbook.llm.html_extraction import extract_main_text
from lotbook.llm.jaccard_join import find_near_duplicates
from lotbook.llm.language import fit_languages, identify_languages
from lotbook.llm.license_templates import FAMILY_NAMES
from lotbook.llm.licenses import scan_licenses
from lotbook.llm.line_dedup import dedup_lines
from lotbook.llm.lm_scoring import score_texts
from lotbook.llm.quality import fit_quality, score_quality
from lotbook.sources.tables import read_parquet

RANK_FILE = "byte_bpe_50k.tiktoken"
QUALITY_CUTOFF = 0.3


def held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` is null or falls in the holdout fold, one of ``n_folds``."""
    return expr(f"coalesce(crc32(CAST(doc_id AS STRING)) % {n_folds} = 0, true)")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Vocabulary.from_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def tokens_with_digests(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and the decoded bytes."""
    return bpe.round_trip(docs, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(packed, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and compute digests to verify the encode/decode round trip."""
    docs = read_parquet(spark, data_dir, "documents")
    return tokens_with_digests(docs, load_default_vocabulary(tokenizer_dir)).drop("ids")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and locate mentions of the common license families."""
    families = [template.name for template in FAMILY_NAMES]
    scanned = scan_licenses(read_parquet(spark, data_dir, "documents"))
    family_matches = F.filter("matches", lambda match: match["template"].isin(families))
    return scanned.withColumn("base", family_matches).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS BIGINT) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs, benchmark = (
        read_parquet(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents for evaluation."""
    docs = read_parquet(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out(5))))
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_parquet(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels for evaluation."""
    docs, labels = (
        read_parquet(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, fit_quality(docs, labels.where(~held_out(5)))).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and select one per group to keep."""
    return find_exact_duplicates(read_parquet(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed.

    Exact duplicates are removed regardless of length. Near duplicates (within two edits) are
    removed only if at least 20 characters long. Empty lines are kept as paragraph separators.
    """
    cleaned = dedup_lines(read_parquet(spark, data_dir, "documents"), min_chars=1)
    return cleaned.withColumn("removed_lines", expr("array_join(removed_lines, ',')"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_parquet(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_repeated",
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out 10% of it."""
    scored = score_texts(read_parquet(spark, data_dir, "documents"), ~held_out(10))
    return scored.select("doc_id", held_out(10).alias("held_out"), *scored.columns[1:])
