"""Term close: compute grades from scores, approve passed courses and award their credits.

Each score is truncated to an integer before summing, and the sum is capped at 100. A negative sum
is invalid for the grade column, so a single one rejects the entire close.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.times import resolve_run_time
from rollbook.operators.changes import update_where
from rollbook.operators.joins import flag_matches, lookup
from rollbook.plans.academic.credits import add_credits, approve, ledger_with
from rollbook.plans.academic.gates import (
    credit_requirements,
    has_insufficient_credits,
    min_balance_per_student,
)
from rollbook.plans.academic.scores import compute_sheet_points
from rollbook.plans.inbox import get_distinct_requests
from rollbook.schema.university import MAX_GRADE, PASS_MARK, YEAR_END
from rollbook.sources.scratch import materialize
from rollbook.store import Change, Store

NEGATIVE_SHEETS = "negative_sheets"
LEDGER_BEFORE_CLOSE = "ledger_before_close"


class SheetTotals(NamedTuple):
    """All grade sheets with their ``points``, new grade and a ``touched`` flag if recomputed."""

    sheets: DataFrame
    refused: bool


def _tally(change: Change) -> SheetTotals:
    """Compute the new grades and write sheets with negative points to ``negative_sheets``."""
    store = change.store
    points = compute_sheet_points(store.table("activities")).select(
        "sheet_id", "points"
    )
    sheets = materialize(store.table("grade_sheets").join(points, "sheet_id", "left"))
    negative_sheets = sheets.filter(F.col("points") < 0)
    negative_count = negative_sheets.count()
    change.report(negative_sheets=negative_count)
    if negative_count:
        change.replace(NEGATIVE_SHEETS, negative_sheets)
    else:
        change.forget(NEGATIVE_SHEETS)
    sheets = sheets.withColumn(
        "touched", F.col("points").isNotNull() & F.lit(not negative_count)
    )
    grade_update = {"grade": F.least("points", F.lit(MAX_GRADE))}
    return SheetTotals(
        update_where(sheets, F.col("touched"), grade_update), refused=negative_count > 0
    )


def _newly_passed_enrolments(totals: SheetTotals, enrolments: DataFrame) -> DataFrame:
    """Return the enrolments with a recomputed sheet at or above the pass mark."""
    passing_sheets = totals.sheets.filter(
        F.col("touched") & (F.col("points") >= PASS_MARK)
    )
    return enrolments.join(
        passing_sheets.select("enrolment_id").distinct(), "enrolment_id", "semi"
    )


def close(change: Change, now: datetime) -> DataFrame | None:
    """Close the term and return the credits awarded, or None if the close is rejected."""
    store = change.store
    totals = _tally(change)
    awards = None
    if not totals.refused:
        change.replace("grade_sheets", totals.sheets.drop("points", "touched"))
        approvals = approve(
            change, _newly_passed_enrolments(totals, store.table("enrolments")), now
        )
        awards = add_credits(change, approvals.filter("flipped"))
    # A rerun awards nothing and must not overwrite the ledger snapshot from the first run.
    if not store.holds(LEDGER_BEFORE_CLOSE) or not (awards is None or awards.isEmpty()):
        change.keep_as(LEDGER_BEFORE_CLOSE, "credit_ledger")
    return awards


def close_term(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Close the term and return every balance with the credits added by the close."""
    store = Store(spark, input_dir, store_dir)
    with store.change("close_term") as change:
        awards = close(change, resolve_run_time(now))
    return ledger_with(store.table("credit_ledger"), awards, "credits_added")


def sync_grades(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute grades from the activities. Sheets without scores keep their existing grade."""
    store = Store(spark, input_dir, store_dir)
    with store.change("sync_grades") as change:
        totals = _tally(change)
        if not totals.refused:
            change.replace("grade_sheets", totals.sheets.drop("points", "touched"))
    return totals.sheets.select("sheet_id", "points", "grade", "touched")


def approve_courses(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Mark pending courses as passed when their recomputed grade reaches the pass mark.

    A pass is permanent and keeps its original date. Credits are awarded immediately, because later
    jobs cannot detect the status change. Returns every approval, with ``flipped`` marking those
    that passed in this run.
    """
    store = Store(spark, input_dir, store_dir)
    with store.change("approve_courses") as change:
        passed_enrolments = _newly_passed_enrolments(
            _tally(change), store.table("enrolments")
        )
        approvals = approve(change, passed_enrolments, resolve_run_time(now))
        add_credits(change, approvals.filter("flipped"))
    return approvals.select(
        "approval_id", "student_id", "course_id", "passed", "passed_at", "flipped"
    )


def approve_courses_at_year_end(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run ``approve_courses`` with the end of the academic year as the run time."""
    return approve_courses(spark, input_dir, store_dir, now=YEAR_END)


def term_rollover(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Close the term and compare each enrolment request's credit check before and after.

    A close can newly block a student by creating a low balance in another degree. The close and a
    snapshot of the previous ledger are committed before the check reads them, so a restart between
    the two steps produces the same comparison.
    """
    store = Store(spark, input_dir, store_dir)
    with store.change("term_rollover") as change:
        close(change, resolve_run_time(now))
    min_balances = min_balance_per_student(
        store.table("credit_ledger"), "lowest_after"
    ).join(
        min_balance_per_student(store.table(LEDGER_BEFORE_CLOSE), "lowest_before"),
        "student_id",
        "left",
    )
    requests = get_distinct_requests(store.input("change_requests"), "enrol")
    requests = lookup(
        requests, credit_requirements(store.table("courses")), ["course_id"]
    )
    checked_requests = lookup(requests, min_balances, ["student_id"]).select(
        "request_id",
        "batch_id",
        "lowest_before",
        "lowest_after",
        has_insufficient_credits("lowest_before").alias("blocked_before"),
        has_insufficient_credits("lowest_after").alias("blocked_after"),
    )
    blocked_requests = checked_requests.filter("blocked_after")
    return flag_matches(
        checked_requests, blocked_requests, ["batch_id"], "batch_blocked"
    ).drop("batch_id")
