"""Read-only data quality checks that report constraint violations and inconsistent rows."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label
from rollbook.functions.terms import normalize_term
from rollbook.operators import checks
from rollbook.operators.joins import lookup, union_all
from rollbook.operators.sizing import shuffles_sized_for
from rollbook.plans.academic.scores import distinct_scores
from rollbook.schema.constraints import Check, InRange, MaxLength, NotNull, not_null
from rollbook.schema.definition import Table
from rollbook.schema.university import (
    CHANGE_REQUESTS,
    ENROLMENT_KEY,
    FULL_SCHEMA,
    INPUT_TABLES,
    RECORD_TABLES,
)
from rollbook.sources.scratch import materialize
from rollbook.store import Store

CHECKED_TABLES = [FULL_SCHEMA[name] for name in INPUT_TABLES]


def _collect_violations(
    store: Store, constraint_type: Any, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    """Run ``check`` on every table with a constraint of the given type and union the results."""
    return union_all(
        check(store.records(t.name), t)
        for t in CHECKED_TABLES
        if t.rules(constraint_type)
    )


def _read_enrolment_requests(store: Store) -> DataFrame:
    return store.input("change_requests").filter(F.col("action") == "enrol")


def check_not_null(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every missing required value in the tables and in the enrolment requests."""
    store = Store(spark, input_dir, store_dir)
    request_definition = CHANGE_REQUESTS.with_constraints(*not_null(*ENROLMENT_KEY))
    request_violations = checks.missing_values(
        _read_enrolment_requests(store), request_definition
    )
    return _collect_violations(store, NotNull, checks.missing_values).unionByName(
        request_violations
    )


def check_domain(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the values that violate their column's length or range constraint."""
    return _collect_violations(
        Store(spark, input_dir, store_dir), MaxLength | InRange, checks.misfit_values
    )


def check_rule(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the rows that violate a check constraint, such as minimum age or term format."""
    violations = _collect_violations(
        Store(spark, input_dir, store_dir), Check, checks.failed_checks
    )
    return violations.select("rule", "table_name", "row_id")


def check_primary_key(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find duplicate or incomplete primary keys. Exact duplicate rows are counted too."""
    store = Store(spark, input_dir, store_dir)

    def alias_ids(*columns: str) -> list:
        return [F.col(column).alias(f"id_{n}") for n, column in enumerate(columns, 1)]

    enrolment_key_cols = [
        *alias_ids("student_id", "course_id"),
        normalize_term().alias("term"),
    ]
    keys_by_table = {
        "enrolments": store.table("enrolments").select(enrolment_key_cols),
        "change_requests": _read_enrolment_requests(store).select(enrolment_key_cols),
        "course_degrees": store.table("course_degrees").select(
            alias_ids("course_id", "degree_id")
        ),
        "activities": store.table("activities").select(alias_ids("activity_id")),
    }
    invalid_keys = union_all(
        checks.find_invalid_keys(df).withColumn("table_name", F.lit(name))
        for name, df in keys_by_table.items()
    )
    return invalid_keys.select(
        "table_name", "id_1", "id_2", "term", "copies", "problem"
    )


def check_unique(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find students with a duplicate e-mail, and courses and degrees with a duplicate name."""
    store = Store(spark, input_dir, store_dir)
    unique_columns = {
        "students": "email",
        "courses": "course_name",
        "degrees": "degree_name",
    }
    duplicate_stats = union_all(
        checks.with_duplicate_stats(
            store.records(name), [column], FULL_SCHEMA[name].id
        ).select(
            F.lit(name).alias("table_name"),
            F.col(FULL_SCHEMA[name].id).alias("row_id"),
            "first_id",
            "copies",
        )
        for name, column in unique_columns.items()
    )
    return duplicate_stats.filter(F.col("copies").isNotNull())


def check_foreign_key(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the orphaned rows for every declared foreign key, grouped by missing parent id."""
    return checks.find_all_orphans(
        CHECKED_TABLES, Store(spark, input_dir, store_dir).table
    )


def check_activity_sheet_links(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the activities whose grade sheet is missing or belongs to another enrolment.

    No constraint enforces this reference, so their scores would be lost or credited to the wrong
    enrolment. The lowest sheet id of the activity's own enrolment is suggested as a replacement.
    """
    store = Store(spark, input_dir, store_dir)
    sheets = store.table("grade_sheets")
    sheet_enrolments = sheets.select(
        "sheet_id", F.col("enrolment_id").alias("sheet_enrolment_id")
    )
    problem = F.when(F.col("sheet_enrolment_id").isNull(), "no_sheet").when(
        F.col("sheet_enrolment_id") != F.col("enrolment_id"), "other_enrolment"
    )
    invalid_links = (
        lookup(store.table("activities"), sheet_enrolments, ["sheet_id"])
        .select(
            "activity_id",
            problem.alias("problem"),
            "sheet_enrolment_id",
            "enrolment_id",
        )
        .filter(F.col("problem").isNotNull())
        .distinct()
    )
    suggestions = sheets.groupBy("enrolment_id").agg(
        F.min("sheet_id").alias("suggested_sheet_id")
    )
    return lookup(invalid_links, suggestions, ["enrolment_id"]).drop("enrolment_id")


def check_double_entries(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find scores re-entered under a new id, which would be double-counted on closing.

    Activities are duplicates if their sheet, name, start time and score match. Returns every
    duplicate except the one with the lowest id, ``first_id``.
    """
    activities = Store(spark, input_dir, store_dir).table("activities")
    scores = distinct_scores(
        activities, "sheet_id", "activity_name", "starts_at"
    ).dropna()
    dedup_key = ["sheet_id", "activity_name", "starts_at", "score"]
    with_stats = checks.with_duplicate_stats(scores, dedup_key, "activity_id")
    duplicates = with_stats.filter(F.col("activity_id") > F.col("first_id"))
    with shuffles_sized_for(activities):
        return materialize(
            duplicates.select("activity_id", "first_id", "sheet_id", "score")
        )


def check_approval_dates(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the approvals whose pass date is inconsistent with their status or creation date."""
    approvals = Store(spark, input_dir, store_dir).table("approvals")
    passed = F.col("passed")
    passed_at = F.col("passed_at")
    problem = first_matching_label(
        {
            "undated_pass": passed & passed_at.isNull(),
            "dated_but_pending": ~passed & passed_at.isNotNull(),
            "passed_before_created": passed_at < F.col("created_at"),
        }
    )
    flagged = approvals.select(
        "approval_id", "student_id", "course_id", problem.alias("problem")
    )
    return flagged.filter(F.col("problem").isNotNull())


def check_saved_rules(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the violations of each active constraint, as saved by loads and schema upgrades.

    The other checks use the full schema. This one validates the store against its own definitions.
    """
    store = Store(spark, input_dir, store_dir)
    table_names = dict.fromkeys([*RECORD_TABLES, *store.manifest.definitions])
    return union_all(
        checks.count_violations(store.table(table.name), table, store.table)
        for table in map(store.definition, table_names)
        if table.constraints
    )
