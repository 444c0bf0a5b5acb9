"""Shuffle large numbers of small entries as arrays, with one row per shard and slot.

The overhead of one row per entry would far exceed the entry itself. Keys are instead hashed into
slots (buckets) of bounded size, and a task receives all entries of a slot as NumPy arrays.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from lotbook.llm.arrays import to_list_array, run_start_mask, mix64
from lotbook.llm.shards import Columns

_ENTRIES_PER_SLOT = 400_000
_MIN_SLOTS = 128

# A key with at least this many entries in one shard is treated as a hot key.
_HOT_KEY_THRESHOLD = 16


def packed_schema(**column_types: str) -> str:
    """Return the output schema of ``pack`` for columns of the given SQL types."""
    return ", ".join(
        [
            "slot long",
            *(f"{name} array<{sql_type}>" for name, sql_type in column_types.items()),
        ]
    )


def unpack(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Flatten packed rows into one NumPy array per entry column."""
    names = (name for name in rows.schema.names if name != "slot")
    return {name: rows[name].flatten().to_numpy(zero_copy_only=False) for name in names}


@dataclass(frozen=True)
class Exchange:
    """A shuffle sized for about ``n_entries``. Callers must group the packed rows by ``slot``."""

    n_entries: int

    def pack(self, keys: np.ndarray, columns: Mapping[str, np.ndarray]) -> Columns:
        """Hash-partition the entries of ``columns`` by ``keys`` into one row per non-empty slot."""
        n_slots = max(_MIN_SLOTS, math.ceil(self.n_entries / _ENTRIES_PER_SLOT))
        slots = (mix64(keys) % np.uint64(n_slots)).astype(np.min_scalar_type(n_slots))
        order = np.argsort(slots, kind="stable")
        starts = np.flatnonzero(run_start_mask(slots[order]))
        offsets = np.append(starts, len(order))
        packed = {
            name: to_list_array(values[order], offsets)
            for name, values in columns.items()
        }
        return {"slot": slots[order[starts]].astype(np.int64), **packed}

    def pack_meeting(
        self, keys: np.ndarray, columns: Mapping[str, np.ndarray]
    ) -> Columns:
        """Like ``pack``, but for ``SlotEntries``: adds ``key`` (long) and ``crowd`` (float).

        Hot keys are salted by shard and task so that no key can overload a slot, even when many
        tasks contain only duplicates of one text. The key's unsalted slot receives only a marker
        entry with a negative ``crowd``.
        """
        order = np.argsort(keys)
        starts = np.flatnonzero(run_start_mask(keys[order]))
        counts = np.diff(starts, append=len(keys))
        estimated_counts = counts * max(self.n_entries / max(len(keys), 1), 1)
        hot_counts = np.where(counts >= _HOT_KEY_THRESHOLD, estimated_counts, 0).astype(
            np.float32
        )

        entry_indices = np.concatenate([order, order[starts[hot_counts > 0]]])
        hot_counts = np.concatenate(
            [np.repeat(hot_counts, counts), -hot_counts[hot_counts > 0]]
        )
        salt = np.where(hot_counts > 0, keys.sum() ^ TaskContext.get().partitionId(), 0)
        entries = {
            name: values[entry_indices]
            for name, values in {"key": keys, **columns}.items()
        }
        return self.pack(entries["key"] ^ salt, {**entries, "crowd": hot_counts})


class SlotEntries:
    """The entries of one slot, sorted by key.

    Where ``crowd`` is 0, the slot contains all of that key's entries in the corpus. Otherwise the
    key is a hot key salted across slots, and ``crowd`` estimates its corpus-wide entry count.
    """

    def __init__(self, rows: pa.RecordBatch):
        columns = unpack(rows)
        order = np.argsort(columns["key"])
        self._group(columns["key"][order])
        hot_counts = columns.pop("crowd")[order]
        self.crowd = self.per_key(np.maximum, np.abs(hot_counts))[hot_counts >= 0]
        self.entries = {
            name: values[order[hot_counts >= 0]] for name, values in columns.items()
        }
        self._group(self.entries["key"])

    def per_key(self, reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` by key with ``reduction``, repeating the result for each entry."""
        return np.repeat(reduction.reduceat(values, self._starts), self._counts)

    def _group(self, keys: np.ndarray) -> None:
        self._starts = np.flatnonzero(run_start_mask(keys))
        self._counts = np.diff(self._starts, append=len(keys))
