"""Validate and apply grades entered manually by teachers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label, is_true
from rollbook.functions.numbers import zero_if_null
from rollbook.functions.times import resolve_run_time
from rollbook.operators.changes import update_from
from rollbook.operators.joins import lookup
from rollbook.plans.academic.credits import add_credits, approve, listed_courses
from rollbook.plans.inbox import ARRIVAL_ORDER, claim_pending_requests
from rollbook.schema.university import MAX_GRADE, PASS_MARK, STUDENT_COURSE_KEY
from rollbook.sources.scratch import materialize
from rollbook.store import Change, Store


def judge_entries(requests: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add ``enrolment_id``, ``old_grade`` and a rejection ``reason`` ('sheet', 'grade' or null)."""
    existing_grades = sheets.select(
        "sheet_id", "enrolment_id", F.col("grade").alias("old_grade")
    )
    reason = first_matching_label(
        {
            "sheet": F.col("old_grade").isNull(),
            "grade": ~is_true(F.col("grade").between(0, MAX_GRADE)),
        }
    )
    return lookup(requests, existing_grades, ["sheet_id"]).withColumn("reason", reason)


def filter_passing_entries(entries: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Return valid entries at or above the pass mark, with their student and course ids."""
    passing_entries = entries.filter(
        F.col("reason").isNull() & (F.col("grade") >= PASS_MARK)
    )
    enrolment_keys = enrolments.select("enrolment_id", *STUDENT_COURSE_KEY)
    return lookup(passing_entries, enrolment_keys, ["enrolment_id"], "inner")


def _approve_and_credit(change: Change, entries: DataFrame, now: datetime) -> DataFrame:
    """Approve and credit passed courses. Return the approving sheets with the credits awarded."""
    store = change.store
    first_passes = materialize(
        filter_passing_entries(entries, store.table("enrolments"))
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(F.min_by("sheet_id", F.struct(*ARRIVAL_ORDER)).alias("sheet_id"))
    )
    newly_approved = (
        approve(change, first_passes, now)
        .filter("flipped")
        .select(*STUDENT_COURSE_KEY)
        .distinct()
    )
    add_credits(change, newly_approved)
    course_credits = listed_courses(store.records, "credits").groupBy("course_id")
    course_credits = course_credits.agg(F.sum("credits").alias("credits_awarded"))
    approving_sheets = first_passes.join(newly_approved, STUDENT_COURSE_KEY)
    return lookup(approving_sheets, course_credits, ["course_id"]).select(
        "sheet_id", F.lit(True).alias("approves"), "credits_awarded"
    )


def post_grades(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Apply teachers' grade entries, approve passed courses and add their credits to the ledger.

    The latest valid entry sets a sheet's grade, but any passing entry approves the course, even if
    it is later overwritten. Returns one row per updated sheet. Entries with an unknown sheet or an
    out-of-range grade are written to ``refused_grades``, and the rest to ``posted_grades``.
    """
    store = Store(spark, input_dir, store_dir)
    sheets = store.table("grade_sheets")
    is_valid = F.col("reason").isNull()
    with store.change("post_grades") as change:
        entries = judge_entries(
            claim_pending_requests(change, "set_grade").drop("action"), sheets
        )
        entries = change.sort_out(
            entries, is_valid, "posted_grades", "refused_grades", ["reason"]
        )
        entries = entries.result().filter(is_valid)
        sheet_updates = entries.groupBy("sheet_id").agg(
            F.min("old_grade").alias("old_grade"),
            F.max_by("grade", F.struct(*ARRIVAL_ORDER)).alias("new_grade"),
            F.count("*").alias("updates"),
        )
        new_grades = sheet_updates.select("sheet_id", F.col("new_grade").alias("grade"))
        change.replace(
            "grade_sheets", update_from(sheets, new_grades, ["sheet_id"]).drop("before")
        )
        approving_sheets = _approve_and_credit(change, entries, resolve_run_time(now))
    return sheet_updates.join(approving_sheets, "sheet_id", "left").withColumns(
        {
            "approves": is_true("approves"),
            "credits_awarded": zero_if_null("credits_awarded"),
        }
    )
