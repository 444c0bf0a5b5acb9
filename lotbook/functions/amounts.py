"""Exact decimal types and aggregates for quantities and monetary values."""

AMOUNT = "DECIMAL(18,4)"
VALUE = "DECIMAL(28,8)"
TICKS_PER_UNIT = 10_000


def to_amount(number: str) -> str:
    """Cast a number to the decimal type used for quantities and unit costs."""
    return f"CAST({number} AS {AMOUNT})"


def to_ticks(number: str) -> str:
    """Convert an amount to integer ticks (units of 0.0001), which always fit in 64 bits."""
    return f"bigint({number} * {TICKS_PER_UNIT})"


def from_ticks(ticks: str) -> str:
    """Convert ``ticks`` back to an amount; the inverse of ``to_ticks``."""
    return to_amount(f"({ticks}) * 0.0001")


def total_amount(number: str = "qty") -> str:
    """Sum a quantity, returning 0 if there are no non-null values."""
    return to_amount(f"coalesce(sum({number}), 0)")


def total_value(value: str = "qty * cost") -> str:
    """Sum monetary values without rounding, returning 0 if there are no non-null values."""
    return f"CAST(coalesce(sum({value}), 0) AS {VALUE})"
