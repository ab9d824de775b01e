"""Order-dependent operations that avoid sending a whole table or a hot group to one task.

Rows are range-partitioned and sorted by the group key and sort order together, so a large group
spans as many partitions as it needs. Each partition is processed independently, and per-partition
summaries carry state across boundaries. The partitions are materialized once, because their range
boundaries are sampled and must be identical for every consumer.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.numbers import zero_if_null
from rollbook.operators.joins import lookup, union_all
from rollbook.operators.sizing import estimate_task_count
from rollbook.sources.scratch import materialize

POSITION = "_position"

_PARTITION_ID = "_slice"
_LOCAL_INDEX = "_place"

SortOrder = Sequence[Column | str]


class NumberedRows(NamedTuple):
    """Rows with a consecutive, 0-based ``POSITION`` column, and the total row count."""

    rows: DataFrame
    size: int


def _sort_into_partitions(
    rows: DataFrame, order: SortOrder, *, distinct: bool = False
) -> DataFrame:
    # A task that also deduplicates holds its partition three times: two hash tables and the sort.
    num_tasks = estimate_task_count(rows) if distinct else None
    partitioned = (
        rows.repartitionByRange(num_tasks, *order)
        if num_tasks
        else rows.repartitionByRange(*order)
    )
    ordered = (
        partitioned.distinct() if distinct else partitioned
    ).sortWithinPartitions(*order)
    index_columns = {
        _PARTITION_ID: F.spark_partition_id(),
        _LOCAL_INDEX: F.monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(index_columns))


def number_rows(
    rows: DataFrame, order: SortOrder, *, distinct: bool = False
) -> NumberedRows:
    """Assign global row numbers by ``order``, which must have no ties.

    ``distinct`` drops exact duplicates first. They share a partition, so no extra shuffle is needed.
    """
    partitioned = _sort_into_partitions(rows, order, distinct=distinct)
    # Collects only one row per partition, regardless of partition size.
    partition_stats = sorted(
        partitioned.groupBy(_PARTITION_ID)
        .agg(F.count("*"), F.min(_LOCAL_INDEX))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][_PARTITION_ID] + 1 if partition_stats else 1)
    total = 0
    for partition_id, row_count, first_index in partition_stats:
        offsets[partition_id] = total - first_index
        total += row_count
    offset = F.expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[{_PARTITION_ID}]"
    )
    return NumberedRows(
        partitioned.withColumn(POSITION, F.col(_LOCAL_INDEX) + offset).drop(
            _PARTITION_ID, _LOCAL_INDEX
        ),
        total,
    )


def rank_in_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    rank_column: str,
    size_column: str,
) -> DataFrame:
    """Add each row's 1-based rank in its group and the group size. ``order`` must have no ties."""
    numbered = number_rows(rows, [*keys, *order]).rows
    group_stats = numbered.groupBy(*keys).agg(
        F.min(POSITION).alias("_first"), F.count("*").alias(size_column)
    )
    return (
        lookup(numbered, group_stats, keys, nulls_match=True)
        .withColumn(rank_column, F.col(POSITION) - F.col("_first") + 1)
        .drop(POSITION, "_first")
    )


def with_preceding_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggregates: Mapping[str, tuple[Callable[[str], Column], Column]],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``aggregates`` maps each output column to an aggregate function and its input expression. The
    function must be able to merge its own partial results: ``sum``, ``min`` or ``max``. An
    aggregate over no values is null.
    """
    partitioned = _sort_into_partitions(rows, [*keys, *order]).withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding)
            for name, (agg_func, _) in aggregates.items()
        }

    # A group that continues from earlier partitions gets a carry-over row with their aggregates.
    # That row has a null local index, so it sorts first in its partition.
    carry_over = (
        partitioned.groupBy(_PARTITION_ID, *keys)
        .agg(
            *[agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()]
        )
        .withColumns(aggregate_preceding(keys, _PARTITION_ID))
        .dropna(how="all", subset=list(aggregates))
    )
    return (
        union_all([partitioned, carry_over])
        .withColumns(aggregate_preceding([_PARTITION_ID, *keys], _LOCAL_INDEX))
        .filter(F.col(_LOCAL_INDEX).isNotNull())
        .drop(_PARTITION_ID, _LOCAL_INDEX)
    )


def with_next_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a ``next`` struct with the ``order`` and ``columns`` values of the group's next row.

    As with ``lead``, it is null for the last row. The order must have no ties within a group.
    """
    descending_order = [F.desc(column) for column in order]
    return with_preceding_totals(
        rows, keys, descending_order, {"next": (F.min, F.struct(*order, *columns))}
    )


def latest_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``order`` and ``columns`` values of the latest row in each group.

    This uses an aggregation, so each task shuffles only one row per group.
    """
    latest = F.max_by(F.struct(*order, *columns), F.struct(*order))
    return rows.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def count_above(
    rows: DataFrame,
    threshold: Column,
    others: DataFrame,
    value: Column,
    keys: Sequence[str],
    count_column: str,
) -> DataFrame:
    """Add the number of rows in ``others`` with the same key and a value above the row's threshold.

    This avoids a many-to-many join. Both sides are reduced to their distinct values per key, which
    are few for columns such as credits, and one running sum yields all the counts. Null keys,
    values and thresholds never match.
    """
    rows = rows.withColumn("_number", threshold.cast("bigint"))
    thresholds = rows.select(*keys, "_number", F.lit(0).alias("_others"))
    other_values = others.select(
        *keys, value.cast("bigint").alias("_number"), F.lit(1).alias("_others")
    )
    window = Window.partitionBy(*keys).orderBy(F.desc("_number"))
    running_count = F.sum("_others").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        thresholds.unionByName(other_values)
        .dropna(subset=[*keys, "_number"])
        .groupBy(*keys, "_number")
        .agg(F.sum("_others").alias("_others"))
        .select(*keys, "_number", running_count.alias(count_column))
    )
    return (
        lookup(rows, counts, [*keys, "_number"])
        .withColumn(count_column, zero_if_null(count_column))
        .drop("_number")
    )
