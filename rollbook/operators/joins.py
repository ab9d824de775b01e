"""Skew-tolerant joins, for keys where a single value may account for much of the table.

Adaptive query execution (AQE) can split a hot key across tasks, but only if both join sides come
directly from a shuffle and no downstream step relies on the join's partitioning. A plain join to an
aggregate breaks the first condition, and one followed by an aggregate on the same key breaks the
second. Spark partitions a null-safe join by expressions that no aggregate shares, so the joins here
meet both.

None of these joins forces a broadcast: Spark chooses one when the measured size allows it.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.sources.scratch import materialize


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` on same-named keys; ``how`` is left, inner, semi or anti.

    Consecutive lookups on the same keys share their partitioning, which prevents AQE from splitting
    skewed partitions, so join such lookup tables to each other first.
    """
    if not nulls_match:
        table = table.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``table``, which may contain duplicate keys."""
    return lookup(
        rows, table.select(*keys).distinct(), keys, "semi", nulls_match=nulls_match
    )


def anti_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in ``table``."""
    return lookup(
        rows, table.select(*keys).distinct(), keys, "anti", nulls_match=nulls_match
    )


def flag_matches(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key exists in ``table``."""
    existing_keys = table.select(*keys).distinct().withColumn(flag_column, F.lit(True))
    return lookup(rows, existing_keys, keys, nulls_match=nulls_match).withColumn(
        flag_column, is_true(flag_column)
    )


def select_ids_as(table: DataFrame, column: str) -> DataFrame:
    """Select a table's id (its first column), aliased to the name of a referencing column."""
    return table.select(F.col(table.columns[0]).alias(column))


def flag_parent_exists(
    rows: DataFrame, parents: DataFrame, column: str, flag_column: str
) -> DataFrame:
    """Like ``flag_matches``, but against parent ids, which are unique and so save a shuffle."""
    parent_ids = select_ids_as(parents, column).withColumn(flag_column, F.lit(True))
    return lookup(rows, parent_ids, [column]).withColumn(
        flag_column, is_true(flag_column)
    )


class ManyToManyJoin:
    """A salted inner join for keys with many rows on both sides, where every pair is needed.

    Such a key can look small to AQE and still send most of the output to one task. Its right-side
    rows are therefore salted into blocks of about ``block`` rows, and each block is joined to the
    left-side rows in its own task. Hot keys are computed once and reused for every left side.
    """

    def __init__(self, right: DataFrame, keys: Sequence[str], block: int = 256):
        self._right, self._keys = right, keys
        block_counts = right.groupBy(*keys).agg(
            F.ceil(F.count("*") / block).alias("_blocks")
        )
        hot_keys = block_counts.filter(F.col("_blocks") > 1)
        self._crowded = None if hot_keys.isEmpty() else materialize(hot_keys)

    def pairs(self, left: DataFrame) -> DataFrame:
        """Join each left row to every right row with the same key."""
        if self._crowded is None:
            return lookup(left, self._right, self._keys, "inner")
        num_blocks = F.coalesce("_blocks", F.lit(1))
        replicated_left = self._in_blocks(
            left, F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        salted_right = self._in_blocks(
            self._right, F.pmod(F.xxhash64(*self._right.columns), num_blocks)
        )
        return replicated_left.join(salted_right, [*self._keys, "_block"]).drop(
            "_block"
        )

    def _in_blocks(self, rows: DataFrame, salt: Column) -> DataFrame:
        # An explicit partition count stops AQE from coalescing partitions whose input is small.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = lookup(rows, self._crowded, self._keys).withColumn("_block", salt)
        return salted.drop("_blocks").repartition(num_partitions, *self._keys, "_block")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block: int = 256
) -> DataFrame:
    """Run a one-off ``ManyToManyJoin``."""
    return ManyToManyJoin(right, keys, block).pairs(left)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
