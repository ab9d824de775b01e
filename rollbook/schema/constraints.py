"""Constraint types that a table can declare.

Constraints are plain value objects, so they can be serialized with a table and updated when a
column is renamed. Row-level constraints expose their violation check as a column expression.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.functions.text import text_length


@dataclass(frozen=True)
class NotNull:
    """The column must not be null."""

    column: str

    def broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class MaxLength:
    """The string must be at most ``limit`` characters long, ignoring trailing spaces."""

    column: str
    limit: int

    def measure(self) -> Column:
        return text_length(self.column)

    def broken(self) -> Column:
        return is_true(self.measure() > self.limit)


@dataclass(frozen=True)
class InRange:
    """The value must be between ``low`` and ``high``, inclusive."""

    column: str
    low: int
    high: int

    def measure(self) -> Column:
        return F.col(self.column)

    def broken(self) -> Column:
        return is_true(~self.measure().between(self.low, self.high))


@dataclass(frozen=True)
class Check:
    """A named SQL condition that must not evaluate to false. A null result passes.

    The condition uses placeholders (``{0}``, ``{1}``, ...) so it stays valid after column renames.
    """

    name: str
    condition: str
    columns: tuple[str, ...]

    def broken(self) -> Column:
        return is_true(~F.expr(self.condition.format(*self.columns)))


@dataclass(frozen=True)
class Unique:
    """The columns must form a unique key. Strings are normalized first, and nulls compare equal."""

    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """The column must be null or reference the id of a row in ``parent``."""

    column: str
    parent: str
    on_delete: Literal["restrict", "cascade", "set null"] = "restrict"


RowConstraint = NotNull | MaxLength | InRange | Check
Constraint = RowConstraint | Unique | ForeignKey


def not_null(*columns: str) -> list[NotNull]:
    """Return a ``NotNull`` constraint for each column."""
    return [NotNull(column) for column in columns]


def columns_of(constraint: Constraint) -> tuple[str, ...]:
    """Return the columns that a constraint references."""
    return (
        constraint.columns
        if isinstance(constraint, Check | Unique)
        else (constraint.column,)
    )
