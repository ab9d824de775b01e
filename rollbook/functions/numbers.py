"""Exact arithmetic on scores and credits."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

POINTS_TYPE = "decimal(14,2)"


def zero_if_null(col: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(col, F.lit(0))


def as_points(total: Column | str) -> Column:
    """Cast a score total to ``POINTS_TYPE``, treating null as 0."""
    return zero_if_null(total).cast(POINTS_TYPE)


def truncate_points(score_col: str = "score") -> Column:
    """Truncate a score toward zero: 30.99 becomes 30 and -0.75 becomes 0."""
    return F.col(score_col).cast("int")


def increase_by_rate(col_name: str, rate: Decimal) -> Column:
    """Increase an integer column by ``rate``, rounding up. Decimal math keeps the ceiling exact."""
    return (F.col(col_name) + F.ceil(F.col(col_name) * F.lit(rate))).cast("int")
