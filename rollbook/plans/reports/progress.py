"""Reports on students' progress towards their degrees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.functions.numbers import zero_if_null
from rollbook.functions.terms import is_term, normalize_term
from rollbook.operators.joins import (
    flag_matches,
    select_ids_as,
    lookup,
    join_many_to_many,
)
from rollbook.operators.ordering import count_above, with_preceding_totals
from rollbook.plans.academic.credits import listed_courses
from rollbook.plans.academic.gates import (
    has_insufficient_credits,
    min_balance_per_student,
)
from rollbook.plans.reports.reconciliation import get_best_grades, deduplicate_approvals
from rollbook.schema.university import STUDENT_COURSE_KEY, STUDENT_DEGREE_KEY
from rollbook.sources.scratch import materialize
from rollbook.store import Store

COURSE_DEGREE_KEY = ["course_id", "degree_id"]


def student_transcripts(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build each student's transcript with the attempts, best grade and approval per course."""
    store = Store(spark, input_dir, store_dir)
    enrolments = (
        store.table("enrolments").filter(is_term()).withColumn("term", normalize_term())
    )
    # collect_set is bounded because there are only 40 valid term codes.
    student_courses = (
        enrolments.join(
            get_best_grades(store.table("grade_sheets")), "enrolment_id", "left"
        )
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(
            F.collect_set("term").alias("terms"),
            F.max("best_grade").alias("best_grade"),
        )
        .join(
            deduplicate_approvals(store.table("approvals")), STUDENT_COURSE_KEY, "left"
        )
    )
    student_courses = lookup(
        student_courses,
        store.visible("students").select("student_id"),
        ["student_id"],
        "semi",
    )
    courses = store.records("courses").select("course_id", "course_name", "credits")
    return lookup(student_courses, courses, ["course_id"], "inner").select(
        *STUDENT_COURSE_KEY,
        "course_name",
        "credits",
        F.size("terms").cast("bigint").alias("attempts"),
        F.array_min("terms").alias("first_term"),
        F.array_max("terms").alias("last_term"),
        "best_grade",
        is_true("passed").alias("passed"),
        "passed_at",
    )


def credit_statements(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the credits each student earned in each existing degree, with a running ``balance``.

    Returns one row per passed course, accumulated in ``passed_at`` order with nulls first.
    """
    store = Store(spark, input_dir, store_dir)
    passed_courses = deduplicate_approvals(store.table("approvals")).filter("passed")
    course_credits = listed_courses(store.records, "course_name", "credits").dropna(
        subset="credits"
    )
    course_credits = lookup(
        course_credits, store.table("degrees"), ["degree_id"], "inner"
    )
    line_items = lookup(passed_courses, course_credits, ["course_id"], "inner").select(
        *STUDENT_DEGREE_KEY,
        "degree_name",
        "course_id",
        "course_name",
        "passed_at",
        "credits",
    )
    running_aggs = {"balance": (F.sum, F.col("credits"))}
    line_items = with_preceding_totals(
        line_items, STUDENT_DEGREE_KEY, ["passed_at", "course_id"], running_aggs
    )
    return line_items.withColumn("balance", zero_if_null("balance") + F.col("credits"))


def degree_progress(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each active student's course counts, credits and rank within their own degree.

    Students with equal credits share the same rank.
    """
    store = Store(spark, input_dir, store_dir)
    students = (
        store.visible("students").filter("active").select("student_id", "degree_id")
    )
    students = lookup(
        students,
        select_ids_as(store.table("degrees"), "degree_id"),
        ["degree_id"],
        "semi",
    )
    courses = store.records("courses").select("course_id", "credits")
    student_courses = lookup(
        store.table("approvals"), students, ["student_id"], "inner"
    )
    student_courses = lookup(student_courses, courses, ["course_id"], "inner")
    student_courses = flag_matches(
        student_courses, store.table("course_degrees"), COURSE_DEGREE_KEY, "own"
    )
    in_degree = F.col("own")
    passed = F.col("passed")
    credits = F.col("credits")
    totals = student_courses.groupBy("student_id").agg(
        F.count_if(in_degree & passed).alias("passed_courses"),
        F.count_if(in_degree & ~passed).alias("pending_courses"),
        F.sum(F.when(in_degree & passed, credits)).alias("credits_earned"),
        F.sum(F.when(~in_degree & passed, credits)).alias("credits_elsewhere"),
    )
    progress = materialize(students.join(totals, "student_id", "left").fillna(0))
    credits_earned = F.col("credits_earned")
    ranked = count_above(
        progress, credits_earned, progress, credits_earned, ["degree_id"], "standing"
    )
    return ranked.withColumn("standing", F.col("standing") + 1)


def open_courses_per_student(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each active student's remaining degree courses that the credit check allows or blocks.

    Avoids joining every student to every course in their degree by counting the degree's courses
    first and then subtracting those the student has passed.
    """
    store = Store(spark, input_dir, store_dir)
    students = (
        store.visible("students").filter("active").select("student_id", "degree_id")
    )
    students = students.join(
        min_balance_per_student(store.table("credit_ledger")), "student_id", "left"
    )
    degree_courses = listed_courses(store.records, "credits_needed")

    passed_courses = (
        store.table("approvals").filter("passed").select(*STUDENT_COURSE_KEY).distinct()
    )
    passed_courses = lookup(
        lookup(passed_courses, students, ["student_id"], "inner"),
        degree_courses,
        COURSE_DEGREE_KEY,
        "inner",
    )
    passed_counts = passed_courses.groupBy("student_id").agg(
        F.count("*").alias("done"),
        F.count_if(has_insufficient_credits()).alias("done_too_dear"),
    )
    balance = F.col("lowest_balance")
    credits_needed = F.col("credits_needed")
    counts = count_above(
        students, balance, degree_courses, credits_needed, ["degree_id"], "too_dear"
    )
    courses_per_degree = degree_courses.groupBy("degree_id").agg(
        F.count("*").alias("offered")
    )
    counts = lookup(counts, courses_per_degree, ["degree_id"]).join(
        passed_counts, "student_id", "left"
    )
    blocked_count = F.col("too_dear") - zero_if_null("done_too_dear")
    return counts.select(
        "student_id",
        balance.cast("int"),
        (zero_if_null("offered") - zero_if_null("done") - blocked_count).alias(
            "open_courses"
        ),
        blocked_count.alias("blocked_courses"),
    )


def shared_courses(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the courses and credits that each pair of degrees has in common.

    Uses a self-join on ``course_id``, so only pairs that share a course are generated.
    """
    degree_courses = listed_courses(
        Store(spark, input_dir, store_dir).records, "credits"
    )
    left = degree_courses.withColumnRenamed("degree_id", "degree_a")
    right = degree_courses.select("course_id", F.col("degree_id").alias("degree_b"))
    degree_pairs = (
        join_many_to_many(left, right, ["course_id"])
        .filter(F.col("degree_a") < F.col("degree_b"))
        .groupBy("degree_a", "degree_b")
        .agg(
            F.count("*").alias("shared_courses"),
            F.sum(zero_if_null("credits")).alias("shared_credits"),
        )
    )
    courses_per_degree = degree_courses.groupBy("degree_id").count()
    for side in "ab":
        degree_pairs = lookup(
            degree_pairs,
            courses_per_degree.toDF(f"degree_{side}", f"courses_{side}"),
            [f"degree_{side}"],
        )
    return degree_pairs
