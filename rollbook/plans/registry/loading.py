"""Loading raw files into the store with the declared constraints enforced.

Rejected rows are written to ``<table>_quarantine`` with the rejection reason.
"""

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.terms import normalize_term
from rollbook.operators.changes import update_where, with_computed_columns
from rollbook.operators.checks import orphans, validate_rows
from rollbook.operators.joins import union_all
from rollbook.operators.sizing import repartition_for_dedup, shuffles_sized_for
from rollbook.plans.academic.activities import SHEET_TOTALS
from rollbook.schema.constraints import ForeignKey, Unique
from rollbook.schema.definition import Table
from rollbook.schema.university import (
    COURSES,
    DEGREES,
    ENROLMENTS,
    FULL_SCHEMA,
    STUDENTS,
)
from rollbook.store import Change, Store
from rollbook.store.keys import init_sequences

BASE_TABLES = (DEGREES, COURSES, STUDENTS, ENROLMENTS)
DOWNSTREAM_TABLES = (
    "activities",
    "approvals",
    "grade_sheets",
    "credit_ledger",
    "course_degrees",
)


def _load_table(
    change: Change, table: Table, df: DataFrame, namespace: str
) -> Future[DataFrame]:
    """Overwrite a table, its definition and its quarantine in one pass over validated rows."""
    quarantine_table = f"{table.name}_quarantine"
    change.truncate(table)
    change.define(table)
    change.forget(quarantine_table)
    extra_columns = df.drop(*table.columns).columns
    write_future = change.sort_out(
        df, F.col("reason").isNull(), table.name, quarantine_table, extra_columns
    )
    change.publish(namespace, table.name)
    # Reserve the ids of quarantined rows too, so that they can be fixed and loaded later.
    init_sequences(change, table.name, tables=change.store.input)
    return write_future


def build_records_store(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    namespace: str = "academic",
) -> DataFrame:
    """Rebuild the store from the raw degrees, courses, students and enrolments.

    Parent tables load first, and quarantining a parent row cascades to its children. Student full
    names are computed and terms are normalised. All existing store contents are replaced. Returns
    every input row's id with its rejection ``reason``, or null if it was loaded.
    """
    store = Store(spark, input_dir, store_dir)
    write_futures: dict[str, Future[DataFrame]] = {}

    def get_valid_rows(name: str) -> DataFrame:
        return write_futures[name].result().filter(F.col("reason").isNull())

    with store.change("build_records_store") as change:
        change.start_over()
        for table in BASE_TABLES:
            df = validate_rows(
                with_computed_columns(store.input(table.name), table),
                table,
                get_valid_rows,
            )
            if table is ENROLMENTS:
                df = update_where(
                    df, F.col("reason").isNull(), {"term": normalize_term()}
                )
            write_futures[table.name] = _load_table(change, table, df, namespace)
    return union_all(
        write_futures[table.name]
        .result()
        .select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id).alias("row_id"),
            "reason",
        )
        for table in BASE_TABLES
    )


def _validate_with_duplicates(store: Store, table: Table) -> DataFrame:
    """Validate a table's distinct rows, collapsing each row's duplicates into one 'repeat' row."""
    df = store.input(table.name)
    if not table.may_repeat_rows:
        return validate_rows(df, table, store.input).withColumn(
            "row_count", F.lit(1).cast("bigint")
        )
    deduplicated = (
        repartition_for_dedup(df)
        .groupBy(*df.columns)
        .agg((F.count("*") - 1).alias("repeats"))
    )
    outcomes = F.stack(
        F.lit(2), "reason", F.lit(1).cast("bigint"), F.lit("repeat"), "repeats"
    )
    return (
        validate_rows(deduplicated, table, store.input)
        .select(*df.columns, outcomes.alias("reason", "row_count"))
        .filter(F.col("row_count") > 0)
    )


def _drop_violated_foreign_keys(
    store: Store, table: Table, validated_df: DataFrame
) -> Table:
    """Return the definition without foreign keys that hold for raw parents but not stored ones."""
    valid_df = validated_df.filter(F.col("reason").isNull())
    violated_keys = [
        key
        for key in table.rules(ForeignKey)
        if key.parent in store.manifest.tables
        and not orphans(valid_df, table, key, store.table(key.parent)).isEmpty()
    ]
    return table.without_constraints(*violated_keys)


def load_academic_tables(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    namespace: str = "academic",
) -> DataFrame:
    """Reload the course listings, grade sheets, activities, approvals and ledger from raw files.

    This is a bulk load: the score cap and downstream rules are skipped, and foreign keys are
    validated against the raw parent files. Constraints that hold after the load are saved, except
    unique keys, which are left to ``upgrade_records_schema``. Returns row counts per table and
    outcome.
    """
    store = Store(spark, input_dir, store_dir)
    all_inputs = union_all(map(store.input, DOWNSTREAM_TABLES))
    with shuffles_sized_for(all_inputs), store.change("load_academic_tables") as change:
        change.forget(SHEET_TOTALS)
        change.draft.last_loads.pop("activities", None)
        full_definitions = [FULL_SCHEMA[name] for name in DOWNSTREAM_TABLES]
        tables = [
            table.without_constraints(*table.rules(Unique))
            for table in full_definitions
        ]
        write_futures = {
            table.name: _load_table(
                change, table, _validate_with_duplicates(store, table), namespace
            )
            for table in tables
        }
        for table in tables:
            change.define(
                _drop_violated_foreign_keys(
                    store, table, write_futures[table.name].result()
                )
            )
    outcome = F.coalesce("reason", F.lit("loaded")).alias("outcome")
    outcomes = union_all(
        future.result().select(F.lit(name).alias("table_name"), outcome, "row_count")
        for name, future in write_futures.items()
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        F.sum("row_count").alias("row_count")
    )
