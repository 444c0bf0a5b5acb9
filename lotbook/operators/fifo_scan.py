"""The only sequential step of lot allocation, run on executors over sorted Arrow batches.

The lowest lot on hand depends on every earlier draw and return, which a window function cannot
express. The caller keeps each group small; this scan streams through the groups and keeps state
only for the open lots of the current group.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

FILL_COLUMNS = ("lot_id", "cost", "qty_before", "qty")

_EVENT_COLUMNS = ("block", "step", "seq", "qty_before", "qty", "cost", "return_step")

# Sentinels for null and "no lot available", outside the valid range of costs, quantities and steps.
_NULL = -(2**63)
_SHORTAGE = _NULL + 1

Lot = tuple[int, int]


class Shelf:
    """Inventory state for one item: on-hand lots, as (id, cost) pairs, and pending returns."""

    def __init__(self) -> None:
        self._lots: list[Lot] = []
        self._left: dict[Lot, int] = {}
        self._due_back: list[tuple[int, Lot, int]] = []

    def receive(self, lot: Lot, qty: int) -> None:
        """Add ``qty`` to the on-hand balance of ``lot``."""
        if lot not in self._left:
            heappush(self._lots, lot)
        self._left[lot] = self._left.get(lot, 0) + qty

    def take(self, step: int, requested_qty: int, return_step: int) -> tuple[Lot, int]:
        """Draw up to ``requested_qty`` from the lowest lot, or return a shortage if out of stock."""
        while self._due_back and self._due_back[0][0] <= step:
            self.receive(*heappop(self._due_back)[1:])
        if not self._lots:
            return (0, _SHORTAGE), requested_qty
        lot, fill_qty = self._lots[0], requested_qty
        if self._left[lot] > requested_qty:
            self._left[lot] -= requested_qty
        else:
            fill_qty = self._left.pop(heappop(self._lots))
        if return_step != _NULL:
            heappush(self._due_back, (return_step, lot, fill_qty))
        return lot, fill_qty


def scan_events(
    batches: Iterable[pa.RecordBatch], kept: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per draw and lot: the ``kept`` columns, then ``FILL_COLUMNS``.

    A receipt has a null ``qty_before`` and stores its lot id in ``seq``.
    """
    group_key, inventory = None, Shelf()
    for batch in batches:
        items = batch["item"].to_numpy(zero_copy_only=False).tolist()
        int_cols = (
            batch[name].cast(pa.int64()).fill_null(_NULL) for name in _EVENT_COLUMNS
        )
        events = zip(items, *(column.to_numpy().tolist() for column in int_cols))
        fills = []
        for row_idx, (
            item,
            block,
            step,
            seq,
            qty_before,
            qty,
            cost,
            return_step,
        ) in enumerate(events):
            if (item, block) != group_key:
                group_key, inventory = (item, block), Shelf()
            if qty_before == _NULL:
                inventory.receive((seq, cost), qty)
                continue
            while qty > 0:
                (lot_id, cost), fill_qty = inventory.take(step, qty, return_step)
                fills += row_idx, lot_id, cost, qty_before, fill_qty
                qty_before = qty_before + fill_qty
                qty = qty - fill_qty
        row_indices, lot_ids, costs, *qty_cols = (
            np.array(fills, np.int64).reshape(-1, 5).T
        )
        draw_cols = batch.select(kept).take(row_indices).columns
        lot_cols = [
            pa.array(lot_ids, mask=costs == _SHORTAGE),
            pa.array(costs, mask=costs <= _SHORTAGE),
        ]
        yield pa.record_batch(
            [*draw_cols, *lot_cols, *qty_cols], names=[*kept, *FILL_COLUMNS]
        )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
