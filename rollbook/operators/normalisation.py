"""Normalise repeated and multi-valued attributes into separate tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label
from rollbook.operators.ordering import POSITION, number_rows
from rollbook.schema.constraints import MaxLength, NotNull
from rollbook.schema.definition import Table


def extract_dimension(
    rows: DataFrame, columns: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Return the distinct values of ``columns`` with a 1-based surrogate key.

    ``shared_by`` is the number of rows with each value. Nulls compare equal, and rows that are null
    in all of the columns are excluded.
    """
    value_counts = (
        rows.dropna(how="all", subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("shared_by"))
    )
    numbered = number_rows(value_counts, columns).rows
    return numbered.select(
        (F.col(POSITION) + 1).alias(surrogate_key), *columns, "shared_by"
    )


def split_multivalued(rows: DataFrame, column: str, child_table: Table) -> DataFrame:
    """Explode an array of structs into one ``child_table`` row per element.

    Each row has the element's array index in ``place`` and, if it violates the child table's
    constraints, a rejection ``reason`` of 'null' or 'length'.
    """
    reason = first_matching_label(
        {
            "null": F.col("_entry").isNull() | child_table.breaks(NotNull),
            "length": child_table.breaks(MaxLength),
        }
    )
    exploded = rows.select(
        child_table.id, F.posexplode(column).alias("place", "_entry")
    )
    return exploded.select("*", "_entry.*").select(
        *child_table.columns, "place", reason.alias("reason")
    )
