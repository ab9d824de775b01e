"""Provisional grade reports, computed from current scores as if the term closed now."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.numbers import as_points, zero_if_null
from rollbook.functions.terms import normalize_term
from rollbook.functions.times import timestamp_literal
from rollbook.operators.joins import lookup
from rollbook.plans.academic.scores import compute_sheet_points
from rollbook.schema.university import (
    MAX_GRADE,
    PASS_MARK,
    STUDENT_COURSE_KEY,
    YEAR_END,
)
from rollbook.store import Store


def sheet_points_left(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each grade sheet's exact total and the points remaining up to ``MAX_GRADE``."""
    store = Store(spark, input_dir, store_dir)
    totals = (
        store.table("activities")
        .select("activity_id", "sheet_id", "score")
        .distinct()
        .groupBy("sheet_id")
        .agg(
            F.count("score").alias("scored"),
            F.count_if(F.col("score").isNull()).alias("unscored"),
            F.sum("score").alias("points"),
        )
    )
    sheets = store.table("grade_sheets").join(totals, "sheet_id", "left")
    return sheets.select(
        "sheet_id",
        zero_if_null("scored").alias("scored"),
        zero_if_null("unscored").alias("unscored"),
        as_points("points").alias("points"),
        as_points(MAX_GRADE - as_points("points")).alias("points_left"),
    )


def course_pass_rates(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the provisional mean grade and pass rate of scored sheets per course and term."""
    store = Store(spark, input_dir, store_dir)
    sheets = store.table("grade_sheets")
    sheets = sheets.join(
        compute_sheet_points(store.table("activities")), "sheet_id", "left"
    )
    points = F.col("points")
    return (
        lookup(sheets, store.table("enrolments"), ["enrolment_id"], "inner")
        .groupBy("course_id", normalize_term().alias("term"))
        .agg(
            F.count("*").alias("sheets"),
            F.count(points).alias("scored"),
            F.count_if(points >= PASS_MARK).alias("passing"),
            F.count_if(points > MAX_GRADE).alias("capped"),
            F.avg(F.when(points > MAX_GRADE, MAX_GRADE).otherwise(points)).alias(
                "mean_grade"
            ),
        )
        .withColumn("pass_rate", F.try_divide("passing", "scored"))
    )


def truncation_failures(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the sheets that would fail only because each score is truncated before summing."""
    store = Store(spark, input_dir, store_dir)
    failed_by_truncation = compute_sheet_points(store.table("activities")).filter(
        (F.col("exact_points") >= PASS_MARK) & (F.col("points") < PASS_MARK)
    )
    sheets = store.table("grade_sheets").join(failed_by_truncation, "sheet_id")
    return lookup(sheets, store.table("enrolments"), ["enrolment_id"]).select(
        "sheet_id",
        *STUDENT_COURSE_KEY,
        "exact_points",
        F.col("points").alias("cut_points")
    )


def marking_backlog(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    due: datetime = YEAR_END
) -> DataFrame:
    """Count the unscored activities that ended before ``due``, per course and term.

    ``sheets_at_stake`` counts the affected sheets that would fail if the term closed now.
    """
    store = Store(spark, input_dir, store_dir)
    activities = store.table("activities")
    overdue = (
        activities.filter(
            F.col("score").isNull() & (F.col("ends_at") < timestamp_literal(due))
        )
        .groupBy("sheet_id")
        .agg(
            F.count_distinct("activity_id").alias("unmarked"),
            F.min("ends_at").alias("since"),
        )
    )
    sheets = overdue.join(compute_sheet_points(activities), "sheet_id", "left")
    sheets = sheets.join(store.table("grade_sheets"), "sheet_id")
    return (
        lookup(sheets, store.table("enrolments"), ["enrolment_id"], "inner")
        .groupBy("course_id", normalize_term().alias("term"))
        .agg(
            F.sum("unmarked").alias("unmarked"),
            F.count("*").alias("sheets"),
            F.count_if(zero_if_null("points") < PASS_MARK).alias("sheets_at_stake"),
            F.min("since").alias("waiting_since"),
        )
    )
