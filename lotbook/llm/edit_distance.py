"""Bounded edit distance between two strings, generated as a Spark SQL expression.

Only diagonals within ``k`` of the main diagonal can lead to a distance of at most ``k``. Their
deltas fit into a few bits of one integer, so each matrix column takes only a few bitwise
operations. See Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit
Distances", Nordic Journal of Computing 10(1), 2003.
"""

MAX_EDITS = 30


def banded_edit_distance(a: str, b: str, k: int) -> str:
    """Build SQL for the code-point Levenshtein distance of ``a`` and ``b``, capped at ``k + 1``."""
    if not 0 <= k <= MAX_EDITS:
        raise ValueError(f"the band holds 0 to {MAX_EDITS} edits")
    pair = f"""struct(
        IF(length({a}) >= length({b}), {a}, {b}) AS long,
        IF(length({a}) >= length({b}), {b}, {a}) AS short,
        least(length({a}), length({b})) AS n,
        abs(length({a}) - length({b})) AS gap)"""
    prefix_length = _binary_search_max("p.n", "left(p.long, {n}) = left(p.short, {n})")
    suffix_length = _binary_search_max(
        "p.n - head", "right(p.long, {n}) = right(p.short, {n})"
    )
    trimmed_pair = f"""struct(
        {_chars_after_prefix("p.long", "p.n + p.gap - head - tail")} AS down,
        {_chars_after_prefix("p.short", "p.n - head - tail")} AS across)"""
    distance = _let(
        "head",
        prefix_length,
        _let("tail", suffix_length, _let("m", trimmed_pair, _scan_band(k))),
    )
    return _let("p", pair, f"IF(p.gap > {k}, {k + 1}, {distance})")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _binary_search_max(limit: str, predicate: str) -> str:
    """Build SQL to binary-search the largest ``{n}`` up to ``limit`` satisfying ``predicate``."""
    candidate = "found + shiftleft(1, power)"
    return f"""aggregate(
        sequence(CAST(log2({limit} + 1) AS INT), 0, -1), 0,
        (found, power) -> IF({candidate} <= {limit} AND {predicate.format(n=candidate)}, {candidate}, found))"""


def _chars_after_prefix(text: str, count: str) -> str:
    """Build SQL for an array of the ``count`` characters of ``text`` after the common prefix."""
    return f"slice(split(substr({text}, head + 1, {count}), ''), 1, {count})"


def _scan_band(k: int) -> str:
    """Build SQL that scans the band of the ``m.down`` by ``m.across`` matrix, column by column.

    In column ``j``, bit ``i`` represents row ``j - k + i``. ``rises`` and ``falls`` mark positive
    and negative vertical deltas (from the row above), and ``level`` marks zero diagonal deltas
    (from the upper-left cell). ``edits`` tracks the diagonal that ends in the last cell.
    """
    band_mask = (1 << 2 * k + 1) - 1
    match_mask = " | ".join(
        f"IF(get(m.down, at.j + {i - k}) = at.c, {1 << i}L, 0L)"
        for i in range(2 * k + 1)
    )
    diagonal_zero = _let(
        "eq",
        match_mask,
        f"((((eq & s.rises) + s.rises) ^ s.rises) | eq | s.falls) & {band_mask}L",
    )
    horizontal_positive = "(s.falls | ~(level | s.rises))"
    next_state = f"""struct(
        ((level & s.rises) | ~(shiftright(level, 1) | {horizontal_positive})) & {band_mask}L AS rises,
        shiftright(level, 1) & {horizontal_positive} AS falls,
        s.edits + 1 - getbit(level, {k} + p.gap) AS edits)"""
    return f"""aggregate(
        transform(m.across, (c, j) -> struct(c AS c, j AS j)),
        struct({band_mask >> k << k}L AS rises, 0L AS falls, p.gap AS edits),
        (s, at) -> IF(s.edits > {k}, s, {_let("level", diagonal_zero, next_state)}),
        s -> s.edits)"""
