"""Language identification: multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from each word, padded with a space on both sides. A shard's counts are
therefore the product of two sparse matrices (texts by distinct words, and distinct words by
buckets), so each distinct word is hashed and scored only once.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotbook.llm.arrays import (
    lengths_to_offsets,
    factorize,
    offsets_to_row_indices,
    row_sums,
    mix64,
    utf8_bytes,
)
from lotbook.llm.shards import (
    Columns,
    filter_by_text,
    map_shards,
    map_partitions,
    select_texts,
    sanitize_text,
)
from lotbook.llm.words import NON_ALPHANUMERIC, split_words

UNDETERMINED = "und"

_SEPARATORS = NON_ALPHANUMERIC + b"0123456789"


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and per-bucket log probabilities for each language, in sorted language order."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int


def fit_languages(
    docs: DataFrame,
    max_order: int = 4,
    n_buckets: int = 1 << 17,
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, using n-grams of order 1 to ``max_order``.

    Rows with a null ``lang`` are skipped, and duplicate rows count once per occurrence. If no rows
    remain, the model has no languages. The model stores ``n_buckets`` values per language. More
    than ``max_languages`` labels raise ``ValueError``, which bounds collect and broadcast sizes.
    """
    labelled = docs.select(
        sanitize_text().alias("text"), col("lang").cast("string")
    ).dropna()
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    languages = tuple(sorted(doc_counts))
    if not languages:
        return LanguageModel(
            (), np.zeros(0), np.zeros((0, n_buckets), np.float32), max_order
        )

    counts = _count_ngrams(labelled, languages, max_order, n_buckets)
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(languages, log_priors, log_probabilities, max_order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, using only its full text.

    Returns ``doc_id``, ``lang_pred`` and its probability ``score`` for every input row, including
    duplicates. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    the model has no languages. N-grams unseen in training are ignored. Ties resolve to the first
    language in sorted order.
    """
    predict = _make_predictor(docs.sparkSession, model)
    return map_shards(
        select_texts(docs),
        lambda shard: {"doc_id": shard["doc_id"], **predict(shard["text"])},
        "doc_id long, lang_pred string, score double",
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Drop rows whose prediction is ``und``, scores below ``min_score`` or is not in ``wanted``.

    ``wanted`` defaults to all of the model's languages. Each row is classified by its own text.
    """
    languages = sorted(
        set(model.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    predict = _make_predictor(docs.sparkSession, model)

    def should_keep(texts: pa.Array) -> pa.BooleanArray:
        predictions = predict(texts)
        is_wanted = pc.is_in(predictions["lang_pred"], pa.array(languages, pa.string()))
        return pc.and_(is_wanted, pc.greater_equal(predictions["score"], min_score))

    return filter_by_text(docs, lambda shards: map(should_keep, shards))


def _make_predictor(
    spark: SparkSession, model: LanguageModel
) -> Callable[[pa.Array], Columns]:
    """Broadcast the log probabilities and return a function that predicts language and score."""
    log_probs = spark.sparkContext.broadcast(model.log_probabilities)
    labels = pa.array(model.languages)
    log_priors = model.log_priors
    max_order = model.max_order

    def predict(texts: pa.Array) -> Columns:
        if not len(labels):
            return {
                "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
                "score": np.zeros(len(texts)),
            }
        ngrams = _Ngrams.of(texts, max_order, log_probs.value.shape[1])
        log_likelihoods = np.column_stack(
            [ngrams.text_sums(row) for row in log_probs.value]
        )
        # Every n-gram order covers the same characters, so average their log-likelihoods.
        log_joint = log_priors + log_likelihoods / max_order
        score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return {
            "lang_pred": pc.if_else(
                has_letter, labels.take(log_joint.argmax(axis=1)), UNDETERMINED
            ),
            "score": pc.if_else(has_letter, score, 0.0),
        }

    return predict


def _count_ngrams(
    labelled: DataFrame, languages: tuple[str, ...], max_order: int, n_buckets: int
) -> np.ndarray:
    """Build the language-by-bucket count matrix, aggregating within and then across partitions."""
    shape = (len(languages), n_buckets)

    def count_partition(shards: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape)
        for shard in shards:
            for language in shard["lang"].unique():
                texts = shard["text"].filter(pc.equal(shard["lang"], language))
                ngrams = _Ngrams.of(texts, max_order, n_buckets)
                counts[languages.index(language.as_py())] += ngrams.bucket_counts(
                    n_buckets
                )
        cells = np.flatnonzero(counts)
        yield {"cell": cells, "n": counts.flat[cells].astype(np.int64)}

    partial_counts = map_partitions(labelled, count_partition, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


@dataclass(frozen=True)
class _Ngrams:
    """Dictionary-encoded words (``codes``), plus each n-gram's word code and hash bucket."""

    codes: np.ndarray
    bounds: np.ndarray
    word: np.ndarray
    bucket: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_order: int, n_buckets: int) -> "_Ngrams":
        words = split_words(texts, _SEPARATORS)
        codes, vocabulary = factorize(words.tokens)
        padded = pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
        utf32_bytes = utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, "<u4")
        char_to_word = offsets_to_row_indices(
            lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        )

        hashes = np.ones(len(code_points), np.uint64)
        word_codes, buckets = [], []
        for offset in range(max_order):
            shifted = code_points[offset:]
            hashes = mix64(hashes[: len(shifted)] + shifted)
            in_same_word = char_to_word[: len(shifted)] == char_to_word[offset:]
            word_codes.append(char_to_word[offset:][in_same_word])
            buckets.append(
                (hashes[in_same_word] % np.uint64(n_buckets)).astype(np.int64)
            )
        return cls(
            codes, words.bounds, np.concatenate(word_codes), np.concatenate(buckets)
        )

    def bucket_counts(self, n_buckets: int) -> np.ndarray:
        """Count the n-grams in each bucket across all texts."""
        return np.bincount(self.bucket, np.bincount(self.codes)[self.word], n_buckets)

    def text_sums(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum ``bucket_values`` over the n-grams of each text."""
        word_sums = np.bincount(self.word, bucket_values[self.bucket])
        return row_sums(word_sums[self.codes], self.bounds)
