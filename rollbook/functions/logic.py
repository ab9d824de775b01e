"""Null-aware helpers for boolean conditions under SQL's three-valued logic."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))


def matching_cases(cases: Iterable[tuple[Column, Mapping[str, Column]]]) -> Column:
    """Return an array with one struct of named values for each case whose condition is true."""
    case_structs = [
        F.when(
            condition, F.struct(*[value.alias(name) for name, value in fields.items()])
        )
        for condition, fields in cases
    ]
    return F.array_compact(F.array(*case_structs))


def explode_matching_cases(
    cases: Iterable[tuple[Column, Mapping[str, Column]]],
) -> Column:
    """Explode ``matching_cases`` into one row per match, so many checks can share a single scan."""
    return F.inline(matching_cases(cases))
