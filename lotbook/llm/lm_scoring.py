"""Score texts with language models trained on the corpus itself.

Both models treat a text as a sequence of words (split on ASCII whitespace, with A-Z lowercased)
followed by an end-of-text marker. The context tree models the bytes of that sequence, and a
smoothed word unigram model is the baseline. Each score is a sum of per-key values over the text's
keys (byte n-grams or words).

The models are unpruned tables that grow with the corpus. Frequent keys are bounded in number, so
they are broadcast. The remaining keys use a shuffle join and are too rare to cause skew.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from lotbook.llm.arrays import factorize, to_list_array, row_sums, utf8_bytes
from lotbook.llm.context_tree import code_lengths
from lotbook.llm.shards import Columns, map_shards, select_texts
from lotbook.llm.staging import stage_table
from lotbook.llm.words import WHITESPACE, Words, split_words
from lotbook.operators.skew import without_broadcast

Keys = tuple[pa.Array, np.ndarray]

# End-of-text marker, also used to pad the context before the first byte. Never occurs in a word.
END = ord("\n")

_KEY_BYTES = 16


def score_texts(
    docs: DataFrame,
    is_train: Column,
    depth: int = 4,
    smoothing: float = 0.1,
    max_broadcast_keys: int = 1 << 22,
) -> DataFrame:
    """Train on the rows of ``docs`` where ``is_train`` is true, then score all rows.

    Returns one row per input row, with ``doc_id`` and:

    - ``score``: log10 probability under context-tree weighting with ``depth`` bytes of context.
    - ``n_bytes``: number of bytes encoded, including the end marker.
    - ``bits_per_byte``: average code length per byte.
    - ``base_score``: log10 probability under the unigram model with additive ``smoothing``.
    - ``n_tokens``: number of tokens, including the end marker.
    - ``n_known``: number of those tokens seen in training.
    - ``train_tokens``: total number of tokens in the training set.

    A null or blank text consists of just the end marker. Rows where ``is_train`` is null are
    excluded from training, and duplicate rows count once per occurrence. With no training data,
    each byte costs eight bits and the base score is 0. At most ``max_broadcast_keys`` keys are
    broadcast per model.
    """
    texts = select_texts(docs, coalesce(is_train, lit(False)).alias("trains"))
    words = _count(
        texts, lambda tokenized: (tokenized.tokens, tokenized.bounds), "string"
    )
    ngrams = _count(texts, lambda tokenized: byte_grams(tokenized, depth), "long")

    n_train_docs = texts.where("trains").count()
    n_words, n_distinct = words.selectExpr(
        "coalesce(sum(n), 0)", "count_if(n > 0)"
    ).first()
    total = n_words + n_train_docs + smoothing * (n_distinct + (n_train_docs > 0) + 1)
    words = words.selectExpr(
        "key",
        "uses",
        f"log10((n + {smoothing!r}D) / {total!r}D) AS log_p",
        "CAST(n > 0 AS BIGINT) AS known",
    )
    ngram_model = ngrams.drop("n").join(
        without_broadcast(code_lengths(ngrams, depth)), "key"
    )
    ngrams = stage_table(ngram_model, "codes").rows

    return _sum_values(texts, words, ngrams, depth, max_broadcast_keys).selectExpr(
        "doc_id",
        "n_words + 1 AS n_tokens",
        f"known + {int(n_train_docs > 0)} AS n_known",
        f"{n_words + n_train_docs}L AS train_tokens",
        f"log_p + {math.log10((n_train_docs + smoothing) / total)!r}D AS base_score",
        "-bits * log10(2) AS score",
        "n_bytes",
        "bits / n_bytes AS bits_per_byte",
    )


def byte_grams(words: Words, depth: int) -> Keys:
    """Return the n-gram ending at each byte, after joining each text's words with single spaces."""
    data, offsets = utf8_bytes(
        pc.binary_join(to_list_array(words.tokens, words.bounds), " ")
    )
    symbols = np.insert(data, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.zeros((len(symbols), 8), np.uint8)
    for lag in range(depth + 1):
        ngrams[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = END
    return pa.array(ngrams.view("<i8").ravel()), offsets


def _count(
    texts: DataFrame, extract_keys: Callable[[Words], Keys], key_type: str
) -> DataFrame:
    """Count occurrences of each ``key`` in all texts (``uses``) and in training texts (``n``)."""

    def count_keys(shard: pa.RecordBatch) -> Columns:
        keys, offsets = extract_keys(split_words(shard["text"], WHITESPACE))
        codes, unique_keys = factorize(keys)
        is_train = np.repeat(
            shard["trains"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        total_counts = np.bincount(codes)
        held_out_counts = np.bincount(codes[~is_train], minlength=len(total_counts))
        return {
            "key": unique_keys,
            "uses": total_counts,
            "n": total_counts - held_out_counts,
        }

    partial = map_shards(
        texts.drop("doc_id"), count_keys, f"key {key_type}, uses long, n long"
    )
    counts = partial.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("n").alias("n")
    )
    return stage_table(counts, "counts").rows


def _broadcast_frequent(model: DataFrame, max_keys: int) -> Broadcast:
    """Broadcast the keys that each account for at least ``1 / max_keys`` of all occurrences.

    The threshold is higher for long keys, which limits the broadcast to ``max_keys`` keys and
    ``16 * max_keys`` bytes of key data.
    """
    total_count = model.agg(F.sum("uses")).first()[0] or 0
    is_string_key = dict(model.dtypes)["key"] == "string"
    size_factor = ceil(octet_length("key") / _KEY_BYTES) if is_string_key else lit(1)
    frequent = model.where(col("uses") >= size_factor * (total_count / max_keys)).drop(
        "uses"
    )
    return model.sparkSession.sparkContext.broadcast(
        frequent.toArrow().combine_chunks()
    )


def _look_up_frequent_keys(
    keys: Keys, frequent: pa.Table
) -> tuple[Columns, pa.ListArray]:
    """For each text, sum the value columns over its frequent keys and list its remaining keys."""
    values, offsets = keys
    indices = (
        pc.index_in(values, value_set=frequent["key"])
        .fill_null(len(frequent))
        .to_numpy()
    )
    sums = {
        name: row_sums(np.append(frequent[name].to_numpy(), 0)[indices], offsets)
        for name in frequent.column_names
        if name != "key"
    }
    rare_idx = np.flatnonzero(indices == len(frequent))
    return sums, to_list_array(
        values.take(rare_idx), np.searchsorted(rare_idx, offsets)
    )


def _sum_values(
    texts: DataFrame,
    word_model: DataFrame,
    ngram_model: DataFrame,
    depth: int,
    max_keys: int,
) -> DataFrame:
    """Compute per-row sizes, word sums (``log_p``, ``known``) and n-gram sums (``bits``)."""
    words_bc = _broadcast_frequent(word_model, max_keys)
    ngrams_bc = _broadcast_frequent(ngram_model, max_keys)

    def sum_frequent_keys(shard: pa.RecordBatch) -> Columns:
        words = split_words(shard["text"], WHITESPACE)
        ngrams = byte_grams(words, depth)
        word_sums, rare_words = _look_up_frequent_keys(
            (words.tokens, words.bounds), words_bc.value
        )
        ngram_sums, rare_ngrams = _look_up_frequent_keys(ngrams, ngrams_bc.value)
        return {
            "doc_id": shard["doc_id"],
            "n_words": words.counts,
            "n_bytes": np.diff(ngrams[1]),
            "rare_words": rare_words,
            "rare_grams": rare_ngrams,
            **word_sums,
            **ngram_sums,
        }

    schema = """doc_id long, n_words long, n_bytes long, log_p double, known long, bits double,
        rare_words array<string>, rare_grams array<long>"""
    partial_sums = map_shards(texts.drop("trains"), sum_frequent_keys, schema)
    with_row_key = partial_sums.withColumn("row_key", monotonically_increasing_id())
    partial_sums = stage_table(with_row_key, "sums").rows

    combined = partial_sums.drop("rare_words", "rare_grams")
    for rare_col, model in (("rare_words", word_model), ("rare_grams", ngram_model)):
        rare_keys = partial_sums.select("row_key", explode(rare_col).alias("key"))
        rare_values = rare_keys.join(without_broadcast(model), "key")
        combined = combined.unionByName(
            rare_values.drop("key", "uses"), allowMissingColumns=True
        )
    sums = [
        F.sum(name).alias(name)
        for name in ("n_words", "n_bytes", "log_p", "known", "bits")
    ]
    return combined.groupBy("row_key").agg(F.max("doc_id").alias("doc_id"), *sums)
