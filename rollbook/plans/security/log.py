"""Helpers for reading the security log.

Each database is processed independently and identified by its exact name. All other identifiers
are normalized before comparison. Records within a database are ordered by ``record_id``, not time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import folded

DATABASE_COLUMN = "database_name"
OBJECT_KEY = [DATABASE_COLUMN, "schema_name", "object_name"]

_IDENTIFIER_COLUMNS = (
    "principal",
    "grantee",
    "role_name",
    "schema_name",
    "object_name",
)


def records(
    log_df: DataFrame, actions: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Filter the log to ``actions`` with non-null ``required_cols`` and normalize identifiers."""
    filtered_df = log_df.filter(F.col("action").isin(*actions))
    for name in required_cols:
        filtered_df = filtered_df.filter(F.col(name).isNotNull())
    return filtered_df.withColumns({name: folded(name) for name in _IDENTIFIER_COLUMNS})
