"""The five activity types and the steps in which they are posted.

A step consists of all rows for one business date and activity. Jobs encode it as a single
integer column, ``step``, which sorts by date and then by activity priority.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from lotbook.functions.sql import literal
from lotbook.functions.text import read_date

_PRIORITY_BITS = 3
_STEPS_PER_DAY = 1 << _PRIORITY_BITS
_UNIX_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Activity:
    """An activity type, with its posting priority within a day and its source table."""

    name: str
    priority: int
    table: str
    id_column: str
    date_column: str

    @property
    def raw_date(self) -> str:
        """SQL for the business date of a raw row, or null if it cannot be parsed."""
        return read_date(self.date_column)

    @property
    def raw_step(self) -> str:
        """SQL for the step of a raw row, or null if its date cannot be parsed."""
        return self.step(self.raw_date)

    def step(self, date_expr: str | None = None) -> str:
        """Return SQL for this activity's step on ``date_expr`` (default: its typed date column)."""
        return f"(unix_date({date_expr or self.date_column}) * {_STEPS_PER_DAY} + {self.priority})"


# Posting order within a day: stock counts come first (start of day) and sales come last.
STOCK_COUNT = Activity("Inventory", 0, "count_sheet", "row_no", "count_date")
PURCHASE = Activity("Purchase", 1, "purchase_log", "purchase_id", "purchase_date")
PRODUCTION = Activity("Production", 2, "production_log", "row_no", "production_date")
REWORK = Activity("Cannibalization", 3, "rework_log", "row_no", "rework_date")
SALES = Activity("Sales", 4, "sales_sheet", "row_no", "sales_date")
ACTIVITIES = (STOCK_COUNT, PURCHASE, PRODUCTION, REWORK, SALES)


def get_activity_by_name(name: str) -> Activity:
    """Look up an activity by the name used in the ledgers."""
    for activity in ACTIVITIES:
        if activity.name == name:
            return activity
    valid_names = ", ".join(activity.name for activity in ACTIVITIES)
    raise ValueError(f"unknown activity {name!r}; expected one of {valid_names}")


@dataclass(frozen=True, order=True)
class Step:
    """A position in the posting order, whether or not it has any rows."""

    day: date
    priority: int

    @classmethod
    def from_number(cls, number: int) -> "Step":
        """Decode a ``step`` column value."""
        days, priority = divmod(number, _STEPS_PER_DAY)
        return cls(_UNIX_EPOCH + timedelta(days=days), priority)

    @property
    def number(self) -> int:
        """This step encoded as a ``step`` column value."""
        return (self.day - _UNIX_EPOCH).days * _STEPS_PER_DAY + self.priority

    def following(self) -> "Step":
        """Return the next step in the posting order."""
        return Step.from_number(self.number + 1)


MAX_STEP = Step(date.max, SALES.priority).following()


def step_date(step: str = "step") -> str:
    """Return SQL for the business date of a step."""
    return f"date_from_unix_date(shiftright({step}, {_PRIORITY_BITS}))"


def step_priority(step: str = "step") -> str:
    """Return SQL for the priority of a step's activity."""
    return f"({step} & {_STEPS_PER_DAY - 1})"


def step_activity(step: str = "step") -> str:
    """Return SQL for the name of a step's activity."""
    names = ", ".join(literal(activity.name) for activity in ACTIVITIES)
    return f"elt({step_priority(step)} + 1, {names})"


def is_activity_step(activity: Activity, step: str = "step") -> str:
    """Return a SQL predicate that checks whether a step belongs to ``activity``."""
    return f"({step_priority(step)} = {activity.priority})"
