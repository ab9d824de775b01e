"""Bulk updates that are validated before anything is written."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.functions.numbers import increase_by_rate
from rollbook.functions.text import mentions
from rollbook.operators import guards
from rollbook.operators.changes import update_where
from rollbook.operators.guards import Update
from rollbook.schema.constraints import Check, RowConstraint, columns_of
from rollbook.schema.university import STUDENTS
from rollbook.store import Store


def guarded_update(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    pattern: str = "data",
    rate: Decimal = Decimal("0.03"),
    max_rows: int = 10,
) -> DataFrame:
    """Increase credits by ``rate``, rounded up, for courses whose name contains ``pattern``.

    Nothing is written if a new value violates the credit check ('check_failed') or more than
    ``max_rows`` courses match ('too_many'). Returns every course with its proposed value, if any.
    """
    store = Store(spark, input_dir, store_dir)
    courses = store.table("courses")
    definition = store.definition("courses")
    column = definition.current_name("credits")
    is_match = mentions("course_name", pattern)
    new_credits = increase_by_rate(column, rate)
    update = Update(is_match, {column: new_credits})
    checks = [check for check in definition.rules(Check) if column in check.columns]
    validation = guards.judge_update(courses, update, checks, max_rows)
    df = courses.withColumns(
        {"matched": is_true(is_match), "proposed": F.when(is_match, new_credits)}
    )
    with store.change("guarded_update") as change:
        change.report(outcome=validation.outcome, rows_matched=validation.matched)
        if validation.outcome == "applied":
            df = update_where(df, *update)
            change.replace("courses", df.select(*courses.columns))
    outcome = F.lit(validation.outcome).alias("outcome")
    credits = F.col(column).cast("int").alias("credits")
    return df.select("course_id", "matched", "proposed", credits, outcome)


def staged_update(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    keep: str = "light",
) -> DataFrame:
    """Add a credit to 'light' courses, then to 'medium' ones, and commit up to a savepoint.

    ``keep`` is the last stage to commit, or 'start' to roll back both. Returns each course's
    credits before the update, after both stages, and as committed.
    """
    store = Store(spark, input_dir, store_dir)
    column = store.definition("courses").current_name("credits")
    credits = F.col(column)
    stages = {
        "light": Update(credits.between(1, 3), {column: credits + 1}),
        "medium": Update(credits.between(4, 6), {column: credits + 1}),
    }
    courses = guards.roll_back(
        guards.apply_stages(store.table("courses"), stages), keep
    )
    with store.change("staged_update") as change:
        change.replace("courses", courses.drop("savepoints"))
    return courses.select(
        "course_id",
        F.col(f"savepoints.{guards.START}.{column}").alias("credits_before"),
        F.col(f"savepoints.medium.{column}").alias("credits_staged"),
        credits.alias("credits"),
    )


def apply_or_reject(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Increment the age of every active student, atomically per degree.

    Other students are 'hidden' from the update and cannot cause it to fail. Students who cause
    their degree's update to be rejected are written to ``age_violations``.
    """
    store = Store(spark, input_dir, store_dir)
    rules = [
        rule for rule in STUDENTS.rules(RowConstraint) if "age" in columns_of(rule)
    ]
    age_update = Update(F.col("active"), {"age": F.col("age").cast("int") + 1})
    students = guards.update_per_group(
        store.table("students"), ["degree_id"], age_update, rules
    )
    with store.change("apply_or_reject") as change:
        students = change.replace("students", students, extra=["status"]).result()
        violations = students.filter(F.col("status") == "violation")
        change.replace(
            "age_violations", violations.select("degree_id", "student_id", "age")
        )
    return students.select("student_id", "age", "status").replace(
        "unmatched", "hidden", "status"
    )
