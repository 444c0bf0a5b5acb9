"""A blocked Bloom filter stored as a small table, using only built-in Spark SQL functions.

Each value sets three bits in one 64-bit word, so a membership test is one broadcast join lookup.
Values are hashed as strings, so the result does not depend on the width of an integer type.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

BITS_PER_VALUE = 3
MAX_WORDS = 1 << 22

_VALUES_PER_WORD = 2
_LANE_WIDTH = 64 // BITS_PER_VALUE


def optimal_num_words(n_values: int) -> int:
    """Return a power-of-two word count that holds ``n_values`` with a low false positive rate."""
    return 1 << (n_values // _VALUES_PER_WORD).bit_length()


def word_index(value: str, n_words: int) -> str:
    """Return SQL for the index of the word that ``value`` hashes to."""
    return f"pmod(xxhash64(string({value})), {n_words})"


def bit_mask(value: str) -> str:
    """Return SQL for the bit mask of ``value``. Each bit uses its own lane, so none collide."""
    lanes = range(BITS_PER_VALUE)
    positions = (
        f"{n * _LANE_WIDTH} + pmod(hash(string({value}), {n}), {_LANE_WIDTH})"
        for n in lanes
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in positions)})"


def fold_filter(words: DataFrame, n_words: int) -> DataFrame:
    """Fold a (word, bits) filter into ``n_words`` words with bitwise OR, one row per word.

    ``n_words`` must divide the original filter size.
    """
    by_word = words.groupBy((col("word") % n_words).alias("word"))
    return by_word.agg(bit_or("bits").alias("bits"))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that stores only non-zero words. ``n_words`` bounds the broadcast size."""

    words: DataFrame
    n_words: int

    def split(self, df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches on ``column``."""
        value = f"tested.{column}"
        word = word_index(value, self.n_words)
        mask = bit_mask(value)
        is_match = expr(f"bloom.word = {word} AND (bloom.bits & {mask}) = {mask}")
        probe = df.alias("tested")
        bloom = broadcast(self.words).alias("bloom")
        return probe.join(bloom, is_match, "left_semi"), probe.join(
            bloom, is_match, "left_anti"
        )
