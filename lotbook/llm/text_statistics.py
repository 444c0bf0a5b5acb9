"""Document-level text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotbook.llm.arrays import (
    factorize,
    bytes_isin,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    utf8_bytes,
)
from lotbook.llm.shards import Columns, map_shards, select_texts
from lotbook.llm.words import WHITESPACE, Words, split_words

_SENTENCE_ENDS = b'.!?"'
_PROSE_PUNCTUATION = b".,;:?'\"()-"

# Byte classes, each reported as a fraction of the text's bytes.
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PROSE_PUNCTUATION,
    "symbol_share": string.punctuation.encode().translate(None, _PROSE_PUNCTUATION),
    "space_share": WHITESPACE,
    "non_ascii_share": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES = 3

STATISTICS = (
    "n_bytes",
    *_BYTE_CLASSES,
    "n_words",
    "bytes_per_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "n_lines",
    "bytes_per_line",
    "distinct_line_share",
    "sentence_line_share",
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` of each row. All are 0 for a null or empty text."""

    def compute_statistics(shard: pa.RecordBatch) -> Columns:
        texts = shard["text"]
        stats = {
            **_byte_statistics(texts),
            **_word_statistics(split_words(texts, WHITESPACE)),
            **_line_statistics(split_words(texts, b"\r\n")),
        }
        return {"doc_id": shard["doc_id"]} | {
            k: v.astype(float) for k, v in stats.items()
        }

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return map_shards(select_texts(docs), compute_statistics, schema)


def _row_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return row_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _byte_statistics(texts: pa.Array) -> Columns:
    data, offsets = utf8_bytes(texts)
    raw = data.tobytes()
    ratios = {
        name: _row_means(bytes_isin(raw, chars), offsets)
        for name, chars in _BYTE_CLASSES.items()
    }
    return {"n_bytes": np.diff(offsets), **ratios}


def _repetition_ratios(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct-token, most-frequent-token and consecutive-repeat ratios."""
    codes, vocabulary = factorize(words.tokens)
    keys = offsets_to_row_indices(words.bounds) * len(vocabulary) + codes
    unique_keys, frequencies = np.unique(keys, return_counts=True)
    rows = unique_keys // max(len(vocabulary), 1)
    counts = np.maximum(words.counts, 1)
    max_freq = np.zeros(len(counts), np.int64)
    np.maximum.at(max_freq, rows, frequencies)
    n_distinct = np.bincount(rows, minlength=len(counts))
    return (
        n_distinct / counts,
        max_freq / counts,
        _row_means(~run_start_mask(keys), words.bounds),
    )


def _word_statistics(words: Words) -> Columns:
    lengths = np.diff(utf8_bytes(words.tokens)[1])
    distinct_ratio, top_ratio, repeat_ratio = _repetition_ratios(words)
    return {
        "n_words": words.counts,
        "bytes_per_word": _row_means(lengths, words.bounds),
        "short_word_share": _row_means(lengths <= _SHORT_WORD_BYTES, words.bounds),
        "distinct_word_share": distinct_ratio,
        "top_word_share": top_ratio,
        "stutter_share": repeat_ratio,
    }


def _line_statistics(lines: Words) -> Columns:
    data, offsets = utf8_bytes(lines.tokens)
    ends_sentence = np.isin(data[offsets[1:] - 1], list(_SENTENCE_ENDS))
    return {
        "n_lines": lines.counts,
        "bytes_per_line": _row_means(np.diff(offsets), lines.bounds),
        "distinct_line_share": _repetition_ratios(lines)[0],
        "sentence_line_share": _row_means(ends_sentence, lines.bounds),
    }
