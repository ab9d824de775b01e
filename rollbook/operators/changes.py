"""Inserts, updates and deletes expressed as DataFrame transformations."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.functions.times import resolve_run_time, timestamp_literal
from rollbook.operators.joins import lookup
from rollbook.schema.definition import NOW, Field, Table


def default_value(field: Field, now: datetime | None = None) -> Column:
    """Return the value a column takes when an insert omits it."""
    value = (
        timestamp_literal(resolve_run_time(now))
        if field.default == NOW
        else F.expr(field.default or "NULL")
    )
    return value.cast(field.type)


def apply_defaults(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Add missing non-computed columns with their defaults. Nulls in existing columns are kept."""
    now = resolve_run_time(now)
    missing_fields = [
        f for f in table.fields if f.name not in df.columns and not f.computed
    ]
    return df.withColumns(
        {field.name: default_value(field, now) for field in missing_fields}
    )


def with_computed_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add or refresh the table's computed columns."""
    return df.withColumns(
        {
            f.name: F.expr(f.computed.format(*f.inputs))
            for f in table.fields
            if f.computed
        }
    )


def find_missing_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct ``source`` keys missing from ``target``, for an insert-if-absent."""
    return (
        source.select(*keys)
        .distinct()
        .join(target.select(*keys).distinct(), list(keys), "anti")
    )


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true, evaluating all values against the old row."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.when(condition, value.cast(dtypes[name])).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite columns with those of the ``source`` row that has the same key, including nulls.

    Adds ``before``, a struct of the previous values that is null for unmatched rows, so callers can
    tell how each row changed. The job fails if multiple source rows match one target row, since the
    result would be nondeterministic.
    """
    update_cols = [column for column in source.columns if column not in keys]
    duplicate_key_error = F.raise_error(
        f"the source of an update repeats a value of {', '.join(keys)}"
    )
    unique_row = F.when(F.count("*") == 1, F.first(F.struct(*update_cols))).otherwise(
        duplicate_key_error
    )
    is_matched = F.col("_after").isNotNull()
    joined = lookup(target, source.groupBy(*keys).agg(unique_row.alias("_after")), keys)
    joined = joined.withColumn("before", F.when(is_matched, F.struct(*update_cols)))
    values = {column: F.col("_after")[column] for column in update_cols}
    return update_where(joined, is_matched, values).drop("_after")


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))
