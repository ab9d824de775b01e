"""Reconcile derived tables against their source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label, is_true
from rollbook.functions.numbers import zero_if_null
from rollbook.operators.checks import TableLoader
from rollbook.plans.academic.credits import balances, earned_credits
from rollbook.schema.university import (
    MAX_GRADE,
    PASS_MARK,
    STUDENT_COURSE_KEY,
    STUDENT_DEGREE_KEY,
)
from rollbook.store import Store


def get_best_grades(sheets: DataFrame) -> DataFrame:
    """Return the highest grade for each enrolment, ignoring out-of-range grades."""
    valid_sheets = sheets.filter(F.col("grade").between(0, MAX_GRADE))
    return valid_sheets.groupBy("enrolment_id").agg(F.max("grade").alias("best_grade"))


def deduplicate_approvals(approvals: DataFrame) -> DataFrame:
    """Return one approval per student and course, marked as passed if any duplicate is."""
    return approvals.groupBy(*STUDENT_COURSE_KEY).agg(
        F.min("approval_id").alias("approval_id"),
        F.bool_or("passed").alias("passed"),
        F.min("passed_at").alias("passed_at"),
    )


def find_ledger_mismatches(load_table: TableLoader) -> DataFrame:
    """Return the balances that differ from the credits earned, classified by ``problem``."""
    expected_credits = earned_credits(
        load_table("approvals").filter("passed"), load_table
    )
    joined = balances(load_table("credit_ledger"), "stored").join(
        expected_credits.withColumnRenamed("credits_added", "expected"),
        STUDENT_DEGREE_KEY,
        "full",
    )
    stored = F.col("stored")
    expected = F.col("expected")
    mismatch_type = first_matching_label(
        {
            "missing": stored.isNull(),
            "unfounded": expected.isNull(),
            "over": stored > expected,
        },
        otherwise="under",
    )
    difference = zero_if_null(stored) - zero_if_null(expected)
    return joined.filter(~stored.eqNullSafe(expected)).select(
        *STUDENT_DEGREE_KEY,
        stored,
        expected,
        difference.alias("difference"),
        mismatch_type.alias("problem")
    )


def reconcile_ledger(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute balances from passed courses and return those that do not match the ledger."""
    return find_ledger_mismatches(Store(spark, input_dir, store_dir).records)


def reconcile_approvals(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find passing grades with no passed approval, and passed approvals with no passing grade."""
    store = Store(spark, input_dir, store_dir)
    joined = (
        store.table("enrolments")
        .join(get_best_grades(store.table("grade_sheets")), "enrolment_id")
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(F.max("best_grade").alias("best_grade"))
        .join(
            deduplicate_approvals(store.table("approvals")), STUDENT_COURSE_KEY, "full"
        )
    )
    has_passing_grade = is_true(F.col("best_grade") >= PASS_MARK)
    is_approved = F.col("passed")
    mismatch_type = first_matching_label(
        {
            "no_approval": has_passing_grade & is_approved.isNull(),
            "still_pending": has_passing_grade & ~is_approved,
            "unsupported_pass": is_approved & ~has_passing_grade,
        }
    )
    classified = joined.select(
        *STUDENT_COURSE_KEY, "approval_id", "best_grade", mismatch_type.alias("problem")
    )
    return classified.filter(F.col("problem").isNotNull())
