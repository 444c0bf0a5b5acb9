"""Gap-free numbering and running totals that never put a large group into one task.

A window function sorts each group in a single task. When a group may be too large for that, the
rows are range-partitioned into consecutive slices. Each slice is processed independently and then
combined with the aggregate of the preceding slices, which is one small row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lotbook.functions.sql import exprs
from lotbook.operators.skew import has_skewed_keys
from lotbook.runtime import max_group_rows, stage

SLICE = "_slice"

# monotonically_increasing_id() holds a row's position in its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1
_MAX_SEQUENCE_LENGTH = 1 << 16
_MIN_ROWS_PER_TASK = 25_000


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _stage_sorted_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Stage ``rows`` as sorted slices, so that a task retry cannot change a row's slice."""
    sort_cols = exprs(*order)
    sorted_rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return stage(
        sorted_rows.selectExpr(
            "*",
            f"spark_partition_id() AS {SLICE}",
            f"monotonically_increasing_id() & {_POSITION_MASK} AS _position",
        )
    )


def preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> str:
    """Build a SQL window spec over the rows before the current row. Use only for small groups."""
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"({partition} ORDER BY {', '.join(order)} {frame})"


def _with_preceding_slice_aggregates(
    rows: DataFrame, keys: Sequence[str], agg_func: str, values: Mapping[str, str]
) -> DataFrame:
    """Add ``_earlier_<name>``: ``agg_func`` of each value over the group's preceding slices.

    Only the first group in a slice can continue from an earlier slice, so the broadcast table
    has fewer rows than there are shuffle partitions.
    """
    window = preceding_rows_window(keys, [SLICE])
    slice_aggs = rows.groupBy(SLICE, *keys).agg(
        *exprs(*(f"{agg_func}({value}) AS {name}" for name, value in values.items()))
    )
    preceding_aggs = slice_aggs.selectExpr(
        SLICE,
        *keys,
        f"count(*) OVER {window} > 0 AS _continued",
        *(f"{agg_func}({name}) OVER {window} AS _earlier_{name}" for name in values),
    )
    continued_groups = preceding_aggs.where("_continued").drop("_continued")
    return rows.join(broadcast(continued_groups), [SLICE, *keys], "left")


def number_rows(
    rows: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add gap-free row numbers as ``output_col``, starting at ``after + 1``.

    ``order`` holds SQL expressions, sorted ascending with nulls first, that must uniquely
    identify each row.
    """
    sliced = _with_preceding_slice_aggregates(
        _stage_sorted_slices(rows, order), [], "sum", {"rows": "1"}
    )
    row_number = (
        f"{after + 1}L + coalesce(_earlier_rows, 0) + _position AS {output_col}"
    )
    return sliced.selectExpr(row_number, *rows.columns)


def number_by_period(
    rows: DataFrame,
    period_col: str,
    order: Sequence[str],
    output_col: str,
    after: int = 0,
    span: str = "1",
) -> DataFrame:
    """Like ``number_rows``, but sort first by ``period_col``, a date or step column.

    Each row reserves ``span`` consecutive numbers and is assigned the first. Per-period offsets
    are broadcast, since the calendar bounds their count, and only a skewed period needs slicing.
    Each task gets consecutive periods, so the result can be written by date without a shuffle.
    """
    totals = rows.groupBy(period_col).agg(
        *exprs("count(*) AS _rows", f"sum({span}) AS _span")
    )
    window = preceding_rows_window([], [period_col])
    rows_per_task = f"greatest(sum(_rows) OVER () DIV {_get_shuffle_partitions(rows)} + 1, {_MIN_ROWS_PER_TASK})"
    offset = f"coalesce(sum(_span) OVER {window}, 0) AS _offset"
    task_id = f"int(coalesce(sum(_rows) OVER {window}, 0) DIV {rows_per_task}) AS _task"
    offsets = stage(totals.selectExpr(period_col, "_rows", offset, task_id))
    max_period_rows, max_task_id = (
        n or 0 for n in offsets.selectExpr("max(_rows)", "max(_task)").first()
    )
    with_offsets = rows.join(broadcast(offsets.drop("_rows")), period_col)
    if max_period_rows <= max_group_rows(rows.sparkSession):
        with_offsets = with_offsets.repartitionById(max_task_id + 1, "_task")
    numbered = (
        OrderedGroups(with_offsets, [period_col, "_task"], order, max_period_rows)
        .add_sums(_within=span)
        .rows
    )
    return numbered.selectExpr(
        f"{after + 1}L + _offset + _within AS {output_col}", *rows.columns
    )


class OrderedGroups:
    """Builder for running aggregates over the preceding rows of ordered groups.

    Keys must not be null; without keys the whole table is one group. ``order`` holds SQL
    expressions, sorted ascending with nulls first, that must uniquely identify each row in a
    group. ``at_most`` is an upper bound on group size, if known.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        at_most: int | None = None,
    ):
        self._keys, self._order = keys, order
        self._is_sliced = not keys or has_skewed_keys(rows, keys, at_most)
        self._rows = (
            _stage_sorted_slices(rows, [*keys, *order]) if self._is_sliced else rows
        )
        self._is_placed = False

    @property
    def rows(self) -> DataFrame:
        """The rows with the aggregates added so far."""
        return self._rows.drop(SLICE, "_position")

    def add_sums(self, **values: str) -> "OrderedGroups":
        """Add a column per named expression with its sum over the group's preceding rows, or 0."""
        return self._add("sum", "coalesce({}, 0) + coalesce({}, 0)", values)

    def add_peaks(self, **values: str) -> "OrderedGroups":
        """Add a column per named expression with its max over the preceding rows, floored at 0."""
        return self._add("max", "greatest({}, {}, 0)", values)

    def _add(
        self, agg_func: str, merge_template: str, values: Mapping[str, str]
    ) -> "OrderedGroups":
        rows, keys, preceding_aggs = self._rows, self._keys, dict.fromkeys(values, "0")
        if self._is_sliced:
            rows = _with_preceding_slice_aggregates(rows, keys, agg_func, values)
            keys = [SLICE, *keys]
            preceding_aggs = {name: f"_earlier_{name}" for name in values}
            if not self._is_placed:
                # Hash partitioning would put several slices in one task and leave other tasks idle.
                rows, self._is_placed = (
                    rows.repartitionById(_get_shuffle_partitions(rows), SLICE),
                    True,
                )
        window = preceding_rows_window(keys, self._order)
        agg_exprs = [
            merge_template.format(
                f"{agg_func}({value}) OVER {window}", preceding_aggs[name]
            )
            + f" AS {name}"
            for name, value in values.items()
        ]
        self._rows = rows.selectExpr(*self._rows.columns, *agg_exprs)
        return self


def explode_range(rows: DataFrame, first: str, last: str, output_col: str) -> DataFrame:
    """Explode the inclusive range ``first`` to ``last`` into ``output_col``.

    Rows with an empty range are dropped. The range is exploded in chunks, so a long one never
    has to fit in a single array.
    """
    chunk_starts = f"sequence(bigint({first}), bigint({last}), {_MAX_SEQUENCE_LENGTH})"
    chunk_values = (
        f"sequence(_start, least(_start + {_MAX_SEQUENCE_LENGTH - 1}, bigint({last})))"
    )
    return (
        rows.where(f"{first} <= {last}")
        .selectExpr("*", f"explode({chunk_starts}) AS _start")
        .selectExpr("* EXCEPT (_start)", f"explode({chunk_values}) AS {output_col}")
    )


def top_row_per_key(rows: DataFrame, keys: Sequence[str], rank_expr: str) -> DataFrame:
    """Keep the row with the highest ``rank_expr`` per key, pre-aggregating before the shuffle."""
    top_row = expr(f"max_by(struct(*), {rank_expr}) AS _best")
    return rows.groupBy(*exprs(*keys)).agg(top_row).selectExpr("_best.*")
