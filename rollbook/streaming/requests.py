"""Streaming jobs that consume the registry's change request feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.functions.times import resolve_run_time
from rollbook.operators.counts import count_by, maintain_count
from rollbook.operators.joins import semi_join
from rollbook.plans.academic.course_counts import comparable_keys
from rollbook.plans.academic.credits import AWARDS, approve_few, ledger_with
from rollbook.plans.academic.enrolment import VERDICTS, enrol
from rollbook.plans.academic.grading import judge_entries, filter_passing_entries
from rollbook.plans.inbox import (
    ARRIVAL_ORDER,
    filter_by_actions,
    claim_pending_requests,
)
from rollbook.schema.university import ENROLMENT_KEY, STUDENT_COURSE_KEY
from rollbook.sources.inputs import stream_input
from rollbook.sources.scratch import materialize
from rollbook.store import Change, Store
from rollbook.streaming.feeds import run_stream, stream_complete_loads

LIVE_COUNTS_TABLE = "live_course_counts"
LIVE_KEYS_TABLE = "live_enrolment_keys"


def stream_enroll(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime | None = None,
    whole_through: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run the enrolment pipeline on each load of requests once it is complete.

    Later loads see earlier enrolments, and a rejected form applies no changes, so it can be
    corrected and resubmitted. The latest load is buffered until a later one arrives, unless
    ``whole_through`` marks it complete. Returns one row per form.
    """
    store = Store(spark, input_dir, store_dir)

    def process_loads(change: Change, loads_df: DataFrame) -> None:
        requests_df = claim_pending_requests(change, "enrol", inbox=loads_df)
        if not requests_df.isEmpty():
            enrol(change, requests_df, resolve_run_time(now), by_load=True)

    requests_stream = stream_input(spark, input_dir, "change_requests")
    stream_complete_loads(
        store, "stream_enroll", requests_stream, process_loads, every, whole_through
    )
    results_df = store.table_or_empty(
        VERDICTS, "load_no int, batch_id bigint, reason string"
    )
    results_by_form = results_df.dropna(subset="load_no").groupBy("load_no", "batch_id")
    return results_by_form.agg(
        F.count("*").alias("requests"),
        F.count("reason").alias("bad_rows"),
        (F.count("reason") == 0).alias("accepted"),
    )


def _update_live_counts(change: Change, requests_df: DataFrame) -> None:
    """Incrementally update the live counts for enrolment keys that the requests add or remove.

    ``live_enrolment_keys`` is a changelog of whether each key is ``present``, versioned by the
    request in ``as_of``. It is seeded from the stored enrolments with a null ``as_of``, which sorts
    before every request.
    """
    store = change.store
    latest_state = F.max(F.struct("as_of", "present"))
    key_states_df = comparable_keys(requests_df, "action", *ARRIVAL_ORDER).withColumns(
        {"as_of": F.struct(*ARRIVAL_ORDER), "present": F.col("action") == "enrol"}
    )
    incoming_df = materialize(
        key_states_df.groupBy(*ENROLMENT_KEY).agg(latest_state.alias("new"))
    )
    existing_df = semi_join(store.table(LIVE_KEYS_TABLE), incoming_df, ENROLMENT_KEY)
    updates_df = materialize(
        incoming_df.join(
            existing_df.groupBy(*ENROLMENT_KEY).agg(latest_state.alias("old")),
            ENROLMENT_KEY,
            "left",
        )
        .filter(F.col("old").isNull() | (F.col("new") > F.col("old")))
        .select(*ENROLMENT_KEY, "new.*", is_true("old.present").alias("was_present"))
    )
    if updates_df.isEmpty():
        return
    change.append(LIVE_KEYS_TABLE, updates_df)
    is_present = F.col("present")
    was_present = F.col("was_present")
    added_df = updates_df.filter(is_present & ~was_present)
    removed_df = updates_df.filter(was_present & ~is_present)
    affected_counts_df = semi_join(
        store.table(LIVE_COUNTS_TABLE), updates_df, ["course_id"]
    )
    change.remove(LIVE_COUNTS_TABLE, affected_counts_df)
    change.append(
        LIVE_COUNTS_TABLE,
        maintain_count(affected_counts_df, ["course_id"], added_df, removed_df),
    )


def stream_course_counts(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_course_counts`` as enrolments and withdrawals arrive, and return it.

    The latest request per student, course and term determines whether that enrolment is counted,
    even if requests arrive out of order. Requests are not validated, so the counts show demand
    upstream of the enrolment pipeline.
    """
    store = Store(spark, input_dir, store_dir)
    if not store.holds(LIVE_KEYS_TABLE):
        null_as_of = F.lit(None).cast("struct<load_no int, request_id bigint>")
        seed_df = comparable_keys(store.table("enrolments")).distinct()
        seed_df = seed_df.withColumns({"as_of": null_as_of, "present": F.lit(True)})
        with store.change("stream_course_counts") as change:
            keys_df = change.replace(LIVE_KEYS_TABLE, seed_df).result()
            change.replace(LIVE_COUNTS_TABLE, count_by(keys_df, ["course_id"]))

    def process_batch(batch_df: DataFrame) -> None:
        with store.change("stream_course_counts", even_if_idle=False) as change:
            _update_live_counts(change, batch_df)

    requests_stream = stream_input(spark, input_dir, "change_requests", max_files)
    run_stream(
        store,
        "stream_course_counts",
        filter_by_actions(requests_stream, "enrol", "withdraw"),
        process_batch,
        every,
    )
    return store.table(LIVE_COUNTS_TABLE)


def stream_grade_credits(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the approvals and the credit ledger as teachers' grade entries arrive.

    A course is credited only once, even with multiple passing entries. Returns every balance with
    the number of courses that this stream has credited to it.
    """
    store = Store(spark, input_dir, store_dir)
    job = "stream_grade_credits"

    def process_batch(batch_df: DataFrame) -> None:
        entries_df = judge_entries(
            batch_df, semi_join(store.table("grade_sheets"), batch_df, ["sheet_id"])
        )
        passing_df = filter_passing_entries(
            materialize(entries_df), store.table("enrolments")
        )
        passing_df = materialize(passing_df.select(*STUDENT_COURSE_KEY))
        pending_df = store.table("approvals").filter(~F.col("passed"))
        pending_df = materialize(semi_join(pending_df, passing_df, STUDENT_COURSE_KEY))
        if not pending_df.isEmpty():
            with store.change(job) as change:
                approve_few(change, pending_df, resolve_run_time(now))

    requests_stream = stream_input(spark, input_dir, "change_requests", max_files)
    run_stream(
        store,
        job,
        filter_by_actions(requests_stream, "set_grade"),
        process_batch,
        every,
    )
    awards_df = (
        store.table(AWARDS).filter(F.col("job") == job) if store.holds(AWARDS) else None
    )
    return ledger_with(store.table("credit_ledger"), awards_df, "courses_added")
