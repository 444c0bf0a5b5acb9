"""Vectorized word tokenization over the UTF-8 bytes of a shard's texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotbook.llm.arrays import bytes_to_arrow, bytes_isin, mix64, utf8_bytes

# The two sets of word separators. Non-ASCII characters are never separators.
WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

UNKNOWN = -1

_LONG_WORD_BYTES = 48
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts: text ``i`` has ``tokens[bounds[i]:bounds[i + 1]]``."""

    tokens: pa.StringArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def codes_in(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or ``UNKNOWN`` if it is absent."""
        return (
            pc.index_in(self.tokens, value_set=vocabulary).fill_null(UNKNOWN).to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, vectorized over eight-byte chunks."""
        data, offsets = utf8_bytes(self.tokens)
        uint64_view = np.ndarray(
            len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1
        )
        lengths = np.diff(offsets)
        hashes = mix64(lengths)
        active = np.flatnonzero(lengths <= _LONG_WORD_BYTES)
        for pos in range(0, _LONG_WORD_BYTES, 8):
            remaining = lengths[active] - pos
            chunk = (
                uint64_view[offsets[active] + pos]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunk)
            active = active[remaining > 8]
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]])
        return hashes


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on ``separators`` into non-empty tokens, lowercasing ASCII letters."""
    data, offsets = utf8_bytes(texts)
    raw = data.tobytes()
    is_word_byte = ~bytes_isin(raw, separators)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(raw)]
    is_word_start[text_starts] = is_word_byte[text_starts]

    word_bytes = raw.translate(bytes(range(256)).lower(), separators)
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    tokens = bytes_to_arrow(word_bytes, word_offsets, pa.string())
    return Words(tokens, np.searchsorted(np.flatnonzero(is_word_start), offsets))
