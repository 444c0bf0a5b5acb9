"""Corpus pipeline: language identification, deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory.
All stages except the last filter the rows of ``docs`` and leave its columns unchanged. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from lotbook.llm.decontamination import drop_contaminated
from lotbook.llm.exact_dedup import drop_exact_duplicates
from lotbook.llm.jaccard_join import drop_near_duplicates
from lotbook.llm.language import drop_unidentified, fit_languages
from lotbook.llm.queries import load_default_vocabulary, tokens_with_digests
from lotbook.llm.staging import stage_table
from lotbook.sources.tables import read_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the corpus languages with probability above 0.5.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes a row from
    training; if no row is labeled, no model can be trained and all texts with letters are kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    return drop_unidentified(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_parquet(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Null text is treated as empty.
    """
    return tokens_with_digests(docs, load_default_vocabulary())


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each intermediate result."""
    docs = read_parquet(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, apply_filter in filter_stages:
        docs = stage_table(apply_filter(spark, docs, sf_dir), name).rows
    return final_stage(spark, docs, sf_dir)
