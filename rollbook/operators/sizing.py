"""Keep task sizes bounded, even when the session has too few shuffle partitions.

Adaptive query execution coalesces small partitions, but does not split large ones for a sort or an
aggregation. Steps that hold all their rows in memory therefore derive their task count from the
size of their input files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame

from rollbook.session import configured
from rollbook.sources import files

# In a sort or a hash table, rows take 20 to 50 times their size in Parquet.
_FILE_BYTES_PER_TASK = 4 << 20

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate a task count from the input file size, or return None if one task is enough."""
    spark = rows.sparkSession
    num_tasks = ceil(
        files.estimate_total_size(spark, rows.inputFiles()) / _FILE_BYTES_PER_TASK
    )
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def repartition_for_dedup(rows: DataFrame) -> DataFrame:
    """Repartition so that dropping or counting exact duplicates needs no further shuffle.

    Intended for data with few duplicates, where partial aggregation before the shuffle would remove
    almost nothing while holding a whole input split in memory.
    """
    num_tasks = estimate_task_count(rows)
    return rows.repartition(num_tasks, *rows.columns) if num_tasks else rows


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise the initial shuffle partition count to suit the size of ``rows``.

    Unlike a repartition, this still lets Spark coalesce small partitions and split a hot join key.
    """
    spark = rows.sparkSession
    num_tasks = estimate_task_count(rows) or 1
    settings_to_raise = [
        key
        for key in _PARTITION_SETTINGS
        if int(spark.conf.get(key) or num_tasks) < num_tasks
    ]
    with configured(spark, dict.fromkeys(settings_to_raise, str(num_tasks))):
        yield
