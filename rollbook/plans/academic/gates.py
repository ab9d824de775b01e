"""Credit checks for courses that require a minimum credit balance to enrol.

The default rule blocks a student whose balance is too low in any degree, and allows a student with
no balance at all. The strict rule considers only the student's own degree.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.functions.numbers import zero_if_null
from rollbook.operators.joins import lookup
from rollbook.operators.ordering import count_above
from rollbook.plans.inbox import get_distinct_requests
from rollbook.store import Store


def min_balance_per_student(
    ledger: DataFrame, output_col: str = "lowest_balance"
) -> DataFrame:
    """Return each student's minimum balance across all degrees."""
    return ledger.groupBy("student_id").agg(F.min("total_credits").alias(output_col))


def credit_requirements(courses: DataFrame) -> DataFrame:
    """Return the credit balance required by each course."""
    return courses.select("course_id", "credits_needed")


def has_insufficient_credits(balance_col: str = "lowest_balance") -> Column:
    """Check whether a balance is below ``credits_needed``. False if either value is null."""
    return is_true(F.col(balance_col) < F.col("credits_needed"))


def credit_gate(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return blocked enrolment requests, each with its count of degrees short of credits."""
    store = Store(spark, input_dir, store_dir)
    ledger = store.table("credit_ledger")
    requests = get_distinct_requests(store.input("change_requests"), "enrol")
    requests = lookup(
        requests, credit_requirements(store.table("courses")), ["course_id"], "inner"
    )
    requests = lookup(
        requests, min_balance_per_student(ledger), ["student_id"], "inner"
    )
    # Negate both sides so that count_above counts the balances below the requirement.
    blocked_requests = count_above(
        requests.filter(has_insufficient_credits()),
        -F.col("credits_needed").cast("bigint"),
        ledger,
        -F.col("total_credits"),
        ["student_id"],
        "short_degrees",
    )
    return blocked_requests.select(
        "request_id",
        "student_id",
        "course_id",
        "credits_needed",
        F.col("lowest_balance").cast("int"),
        "short_degrees",
    )


def credit_gate_strict(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check enrolment requests under both the strict (own degree) rule and the default rule.

    The strict rule treats a missing balance in the student's own degree as 0.
    """
    store = Store(spark, input_dir, store_dir)
    students = store.visible("students").selectExpr(
        "student_id", "degree_id AS own_degree"
    )
    own_degree_credits = F.when(
        F.col("degree_id") == F.col("own_degree"), F.col("total_credits")
    )
    balances = (
        lookup(store.table("credit_ledger"), students, ["student_id"], "inner")
        .groupBy("student_id")
        .agg(
            F.sum(own_degree_credits).alias("own_balance"),
            F.min("total_credits").alias("lowest_balance"),
        )
    )
    student_balances = students.join(balances, "student_id", "left")
    student_balances = student_balances.withColumn(
        "own_balance", zero_if_null("own_balance").cast("int")
    )
    requests = get_distinct_requests(store.input("change_requests"), "enrol")
    requests = lookup(
        requests, credit_requirements(store.table("courses")), ["course_id"], "inner"
    )
    return lookup(requests, student_balances, ["student_id"], "inner").select(
        "request_id",
        "own_balance",
        has_insufficient_credits("own_balance").alias("flagged"),
        has_insufficient_credits("lowest_balance").alias("flagged_any_degree"),
    )
