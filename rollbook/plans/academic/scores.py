"""Score aggregations over ``activities``, the largest table.

The table may contain duplicate rows. Columns are pruned before deduplication, and that shuffle is
partitioned by activity, so a sheet with a large share of the rows does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import as_points, truncate_points
from rollbook.operators.sizing import repartition_for_dedup


def distinct_scores(
    activities: DataFrame, key_col: str = "sheet_id", *extra_cols: str
) -> DataFrame:
    """Return distinct activities with a non-null score and ``key_col``, plus any ``extra_cols``."""
    scored = activities.filter(F.col("score").isNotNull() & F.col(key_col).isNotNull())
    return repartition_for_dedup(
        scored.select("activity_id", key_col, "score", *extra_cols)
    ).distinct()


def compute_sheet_points(activities: DataFrame) -> DataFrame:
    """Sum each sheet's scores as ``exact_points``, and its truncated scores as ``points``."""
    return (
        distinct_scores(activities)
        .groupBy("sheet_id")
        .agg(
            F.sum(truncate_points()).alias("points"),
            as_points(F.sum("score")).alias("exact_points"),
        )
    )
