"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

The ``tokenizers`` library handles pre-tokenization and merging. It operates on characters, so each
byte is mapped to one printable character; decoding inverts that mapping.
"""

import base64
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from lotbook.llm.arrays import (
    lengths_to_offsets,
    bytes_to_arrow,
    factorize,
    to_list_array,
    concat_ranges,
    utf8_bytes,
)
from lotbook.llm.shards import Columns, map_partitions, select_texts

_ENCODED_SCHEMA = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
_CHUNKS_PER_CALL = 2048

# UTF-8 encodings of non-ASCII whitespace, as two- or three-byte big-endian integers.
_MULTIBYTE_WHITESPACE = [
    int.from_bytes(chr(code).encode())
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a placeholder from U+0100 up."""
    placeholders = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(placeholders)
        for c in map(chr, range(256))
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary without special tokens, stored as ``tokenizers`` JSON."""

    definition: str

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line.

        The rank is both the token id and its merge priority. Pre-tokenization uses the standard
        byte-level pattern: contractions, runs of letters, digits or symbols, and whitespace.
        """
        byte_to_char = bytes_to_unicode()
        lines = Path(path).read_bytes().splitlines()
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in (line.split() for line in lines if line)
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def token_bytes(self) -> pa.BinaryArray:
        """Return the bytes of every token, indexed by id, with null for unused ids."""
        char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        vocab = json.loads(self.definition)["model"]["vocab"]
        by_id = {
            id_: token.translate(char_to_byte).encode("latin-1")
            for token, id_ in vocab.items()
        }
        return pa.array(map(by_id.get, range(max(by_id) + 1)), pa.binary())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text without truncation, returning ``doc_id``, ``ids``, ``starts``, ``ends``.

    Token ``i`` spans the code points ``[starts[i], ends[i])``. If a character is split across
    tokens, each token's span includes it. Null and empty texts have no tokens, and special token
    strings are treated as plain text. Every input row, including duplicates, yields one output row.
    """
    return _map_encoded(docs, vocabulary, lambda ids: {}, _ENCODED_SCHEMA)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``encode``, but adds two columns derived from the ids in the same Python worker.

    ``packed`` holds the ids as little-endian unsigned 32-bit integers, the format that training
    jobs memory-map, and ``decoded`` holds the decoded bytes.
    """
    token_bytes = vocabulary.token_bytes()

    def derive_columns(ids: pa.ListArray) -> Columns:
        return {"packed": _pack(ids), "decoded": _decode(ids, token_bytes)}

    return _map_encoded(
        docs,
        vocabulary,
        derive_columns,
        f"{_ENCODED_SCHEMA}, packed binary, decoded binary",
    )


def decode_bytes(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null array yields empty bytes; an unknown id raises an error."""
    token_bytes = vocabulary.token_bytes()

    @arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        return _decode(batch, token_bytes)

    return decode(ids)


def decode_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text.

    Characters split across tokens are reassembled. If ``ids`` is a slice that starts or ends
    mid-character, the invalid bytes are replaced with U+FFFD.
    """
    return make_valid_utf8(decode_bytes(ids, vocabulary).cast("string"))


def _map_encoded(
    docs: DataFrame,
    vocabulary: Vocabulary,
    derive_columns: Callable[[pa.ListArray], Columns],
    schema: str,
) -> DataFrame:
    token_sizes = np.diff(utf8_bytes(vocabulary.token_bytes().fill_null(b""))[1])

    def encode_shards(shards: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for encoded in map(
            _Encoder(vocabulary.definition, token_sizes).encode_shard, shards
        ):
            yield {**encoded, **derive_columns(encoded["ids"])}

    return map_partitions(select_texts(docs), encode_shards, schema)


def _decode(ids: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.BinaryArray:
    tokens = token_bytes.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("a token id is null or not in the vocabulary")
    data, byte_offsets = utf8_bytes(tokens)
    return bytes_to_arrow(data, byte_offsets[_list_offsets(ids)], pa.binary())


def _pack(ids: pa.ListArray) -> pa.BinaryArray:
    data = ids.flatten().to_numpy().astype("<u4")
    return bytes_to_arrow(data, _list_offsets(ids) * data.itemsize, pa.binary())


def _list_offsets(list_array: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())


def _chunk_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark the offsets in ``[0, len(data)]`` where ASCII whitespace follows non-whitespace.

    No match of the pre-tokenization pattern crosses these boundaries, so each chunk tokenizes
    the same way regardless of context.
    """
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]

    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    prev_bytes = sum(
        data.take(after_multibyte - lag, mode="clip").astype(np.int64) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    follows_space = np.isin(prev_bytes, _MULTIBYTE_WHITESPACE) | np.isin(
        prev_bytes & 0xFFFF, _MULTIBYTE_WHITESPACE
    )
    is_boundary[after_multibyte[follows_space]] = False
    return is_boundary


class _Encoder:
    """Encodes each distinct chunk in a shard once, then reassembles each document's tokens."""

    def __init__(self, definition: str, token_sizes: np.ndarray):
        self._tokenizer = Tokenizer.from_str(definition)
        self._token_sizes = token_sizes

    def encode_shard(self, shard: pa.RecordBatch) -> Columns:
        data, text_offsets = utf8_bytes(shard["text"])
        is_boundary = _chunk_boundary_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        codes, unique_chunks = factorize(
            bytes_to_arrow(data, chunk_offsets, pa.string())
        )
        (ids, starts, ends), unique_token_offsets = self._encode_chunks(unique_chunks)

        token_counts = np.diff(unique_token_offsets)[codes]
        token_indices = concat_ranges(unique_token_offsets[codes], token_counts)
        first_chunks = np.searchsorted(chunk_offsets, text_offsets)
        doc_token_offsets = lengths_to_offsets(token_counts)[first_chunks]

        char_offsets = lengths_to_offsets(
            pc.utf8_length(unique_chunks).to_numpy()[codes]
        )
        starts_in_doc = char_offsets[:-1] - np.repeat(
            char_offsets[first_chunks[:-1]], np.diff(first_chunks)
        )
        shift = np.repeat(starts_in_doc.astype(np.int32), token_counts)
        return {
            "doc_id": shard["doc_id"],
            "ids": to_list_array(ids[token_indices], doc_token_offsets),
            "starts": to_list_array(starts[token_indices] + shift, doc_token_offsets),
            "ends": to_list_array(ends[token_indices] + shift, doc_token_offsets),
        }

    def _encode_chunks(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the stacked token ids, starts and ends, and each chunk's token offsets.

        Adjacent chunks with a safe boundary are encoded as one string to reduce tokenizer calls.
        """
        data, chunk_offsets = utf8_bytes(chunks)
        needs_split = ~_chunk_boundary_mask(data)[chunk_offsets]
        needs_split[::_CHUNKS_PER_CALL] = True
        segments = bytes_to_arrow(
            data, chunk_offsets[needs_split], pa.string()
        ).to_pylist()
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in segments
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)

        byte_offsets = lengths_to_offsets(self._token_sizes[ids])
        token_offsets = np.searchsorted(byte_offsets, chunk_offsets)
        char_positions = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
        chunk_starts = np.repeat(
            char_positions[chunk_offsets[:-1]], np.diff(token_offsets)
        )
        starts = char_positions[byte_offsets[:-1]]
        last_chars = char_positions[byte_offsets[1:] - 1]
        return (
            np.stack([ids, starts - chunk_starts, last_chars + 1 - chunk_starts]),
            token_offsets,
        )
