"""Table-level constraint validation, implemented as scans, aggregations and joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import (
    any_of,
    explode_matching_cases,
    first_matching_label,
)
from rollbook.functions.text import folded
from rollbook.operators.joins import (
    flag_matches,
    flag_parent_exists,
    select_ids_as,
    lookup,
    union_all,
)
from rollbook.schema.constraints import (
    Check,
    Constraint,
    ForeignKey,
    InRange,
    MaxLength,
    NotNull,
    RowConstraint,
    Unique,
    columns_of,
)
from rollbook.schema.definition import Table

# Loads a table by name. The first column of the result must be the table's id.
TableLoader = Callable[[str], DataFrame]


def _find_row_violations(
    rows: DataFrame,
    table: Table,
    rules: Sequence[RowConstraint],
    detail_columns: Callable[[RowConstraint], dict[str, Column]],
) -> DataFrame:
    """Return one row per input row and violated rule, using a single scan."""
    violations = rows.filter(any_of(rule.broken() for rule in rules)).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.id).alias("row_id"),
        explode_matching_cases((rule.broken(), detail_columns(rule)) for rule in rules),
    )
    return violations.distinct() if table.may_repeat_rows else violations


def missing_values(rows: DataFrame, table: Table) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``column_name`` for each null in a required column."""
    return _find_row_violations(
        rows,
        table,
        table.rules(NotNull),
        lambda rule: {"column_name": F.lit(rule.column)},
    )


def misfit_values(rows: DataFrame, table: Table) -> DataFrame:
    """Return length and range violations, with the offending length or value in ``found``."""
    return _find_row_violations(
        rows,
        table,
        table.rules(MaxLength | InRange),
        lambda rule: {
            "column_name": F.lit(rule.column),
            "found": rule.measure().cast("bigint"),
        },
    )


def failed_checks(rows: DataFrame, table: Table) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``rule`` for each check constraint violation."""
    return _find_row_violations(
        rows, table, table.rules(Check), lambda rule: {"rule": F.lit(rule.name)}
    )


def find_invalid_keys(keys: DataFrame) -> DataFrame:
    """Return primary keys that contain a null or are duplicated, given only the key columns."""
    problem = first_matching_label(
        {
            "null": any_of(F.col(column).isNull() for column in keys.columns),
            "repeated": F.col("copies") > 1,
        }
    )
    key_counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("copies"))
    return key_counts.withColumn("problem", problem).dropna(subset="problem")


def with_duplicate_stats(
    rows: DataFrame, columns: Sequence[str], id_column: str, among: Column | None = None
) -> DataFrame:
    """Add the lowest id (``first_id``) and row count (``copies``) of each duplicated unique key.

    Both are null for keys without duplicates. Only rows matching ``among`` are counted. Rows are
    aggregated before the join and only duplicated keys are joined back, so a heavily skewed key is
    safe.
    """
    dtypes = dict(rows.dtypes)
    keys = {
        f"_key_{c}": folded(c) if dtypes[c] == "string" else F.col(c) for c in columns
    }
    keyed = rows.withColumns(keys)
    duplicate_keys = (
        (keyed if among is None else keyed.filter(among))
        .groupBy(*keys)
        .agg(F.min(id_column).alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return lookup(keyed, duplicate_keys, list(keys), nulls_match=True).drop(*keys)


def reject_where(rows: DataFrame, label: str, condition: Column) -> DataFrame:
    """Set ``reason`` to ``label`` on rows that match the condition and are not already rejected."""
    return rows.withColumn("reason", F.coalesce("reason", F.when(condition, label)))


def reject_duplicates(
    rows: DataFrame, columns: Sequence[str], id_column: str, label: str
) -> DataFrame:
    """Among the rows without a ``reason``, reject all but the lowest id for each unique key."""
    with_stats = with_duplicate_stats(
        rows, columns, id_column, among=F.col("reason").isNull()
    )
    return reject_where(with_stats, label, F.col(id_column) > F.col("first_id")).drop(
        "first_id", "copies"
    )


def reject_unique_conflicts(
    rows: DataFrame, existing: DataFrame, column: str, id_column: str, label: str
) -> DataFrame:
    """Reject new rows whose unique string value conflicts with an existing or earlier new row."""
    existing_values = existing.select(folded(column).alias("_text"))
    flagged = flag_matches(
        rows.withColumn("_text", folded(column)),
        existing_values,
        ["_text"],
        "_taken",
        nulls_match=True,
    )
    # Every row that matches an existing value is rejected, so the two checks are independent.
    flagged = reject_duplicates(flagged, [column], id_column, label)
    return reject_where(flagged, label, F.col("_taken")).drop("_text", "_taken")


def orphans(
    rows: DataFrame, table: Table, foreign_key: ForeignKey, parents: DataFrame
) -> DataFrame:
    """Return each unmatched foreign key value (``missing_id``) and its row count (``orphans``)."""
    parent_ids = select_ids_as(parents, "missing_id")
    children = rows.withColumn("missing_id", F.col(foreign_key.column)).dropna(
        subset="missing_id"
    )
    orphan_count = F.count("*").alias("orphans")
    if not table.may_repeat_rows:
        return (
            children.groupBy("missing_id")
            .agg(orphan_count)
            .join(parent_ids, "missing_id", "anti")
        )
    # Duplicate rows count once. Deduplication needs a shuffle, so apply it only to the orphans.
    unmatched = lookup(children, parent_ids, ["missing_id"], "anti").select(
        "missing_id", *table.key_columns
    )
    return unmatched.distinct().groupBy("missing_id").agg(orphan_count)


def _prepare_constraint_checks(
    rows: DataFrame, constraints: Sequence[Constraint], load_table: TableLoader
) -> tuple[DataFrame, list[Column]]:
    """Return the rows with any helper columns added, and a violation condition per constraint."""
    id_column = rows.columns[0]
    conditions = []
    for index, rule in enumerate(constraints):
        helper_column = f"_found_{index}"
        match rule:
            case ForeignKey(column, parent):
                rows = flag_parent_exists(
                    rows, load_table(parent), column, helper_column
                )
                conditions.append(F.col(column).isNotNull() & ~F.col(helper_column))
            case Unique(key):
                rows = with_duplicate_stats(rows, key, id_column)
                rows = rows.withColumnRenamed("copies", helper_column).drop("first_id")
                conditions.append(F.col(helper_column).isNotNull())
            case _:
                conditions.append(rule.broken())
    return rows, conditions


def flag_violations(
    rows: DataFrame,
    constraints: Sequence[Constraint],
    load_table: TableLoader,
    flag_column: str,
) -> DataFrame:
    """Add a boolean column indicating whether the row violates any of the constraints."""
    prepared, conditions = _prepare_constraint_checks(rows, constraints, load_table)
    return prepared.select(*rows.columns, any_of(conditions).alias(flag_column))


def count_violations(
    rows: DataFrame, table: Table, load_table: TableLoader
) -> DataFrame:
    """Return one row per table constraint, with ``rows_checked`` and ``violations`` counts."""
    prepared, conditions = _prepare_constraint_checks(
        rows, table.constraints, load_table
    )
    summaries = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(type(rule).__name__).alias("kind"),
            F.lit(", ".join(columns_of(rule))).alias("column_names"),
            F.count("*").alias("rows_checked"),
            F.count_if(condition).alias("violations"),
        )
        for rule, condition in zip(table.constraints, conditions, strict=True)
    ]
    return prepared.agg(F.array(*summaries).alias("tallies")).select(
        F.inline("tallies")
    )


def validate_rows(rows: DataFrame, table: Table, load_table: TableLoader) -> DataFrame:
    """Add each row's first rejection ``reason``, or null if the row is valid.

    The reasons, in order, are 'null', 'length', 'check', 'parent' and 'duplicate'. Among otherwise
    valid rows that share a unique key, the one with the lowest id is kept.
    """
    reason = first_matching_label(
        {
            "null": table.breaks(NotNull),
            "length": table.breaks(MaxLength),
            "check": table.breaks(InRange | Check),
            "parent": F.col("_orphan"),
        }
    )
    rows = flag_violations(rows, table.rules(ForeignKey), load_table, "_orphan")
    rows = rows.withColumn("reason", reason).drop("_orphan")
    for unique in table.rules(Unique):
        rows = reject_duplicates(rows, unique.columns, table.id, "duplicate")
    return rows


def find_all_orphans(
    definitions: Sequence[Table], load_table: TableLoader
) -> DataFrame:
    """Run ``orphans`` on every foreign key, labelling the results by table and column name."""
    return union_all(
        orphans(
            load_table(table.name), table, foreign_key, load_table(foreign_key.parent)
        ).select(
            F.lit(table.name).alias("table_name"),
            F.lit(foreign_key.column).alias("column_name"),
            "*",
        )
        for table in definitions
        for foreign_key in table.rules(ForeignKey)
    )
