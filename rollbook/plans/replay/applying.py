"""Apply the inserts, updates and deletes of the accepted statements to each table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.terms import normalize_term
from rollbook.functions.times import resolve_run_time, timestamp_literal
from rollbook.operators.changes import update_from, with_computed_columns
from rollbook.operators.counts import count_by
from rollbook.operators.joins import semi_join, union_all
from rollbook.operators.ordering import latest_per_group, number_rows
from rollbook.operators.referential import MARKS, is_deleted, plan_delete
from rollbook.plans.academic.course_counts import COURSE_COUNTS
from rollbook.plans.academic.credits import add_credits
from rollbook.plans.inbox import mark_handled
from rollbook.plans.registry.contacts import link_contacts
from rollbook.plans.registry.deletes import TARGETS, tables_in_use
from rollbook.plans.registry.student_edits import merge_edits, winning_edits
from rollbook.plans.replay import facts
from rollbook.plans.replay.settling import settle
from rollbook.plans.replay.statements import does, in_arrival_order
from rollbook.schema.university import ENROLMENT_KEY, FULL_SCHEMA, STUDENT_COURSE_KEY
from rollbook.session import configured
from rollbook.sources.memory import release_memory
from rollbook.sources.scratch import materialize
from rollbook.store import Change, Store
from rollbook.store.keys import prepare_new_rows, init_sequences

_INSERT_TABLES = (
    "degrees",
    "courses",
    "students",
    "enrolments",
    "grade_sheets",
    "approvals",
)

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_MAX_STATIC_BROADCAST_BYTES = 256 << 10


def _get_safe_broadcast_conf(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that defer all but very small broadcasts to AQE's runtime statistics.

    Spark estimates a key column of the wide, mostly null requests at about 1% of their file size.
    Based on that estimate, it would collect millions of keys for a broadcast join.
    """
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return {
        _BROADCAST_THRESHOLD_KEY: str(min(threshold, _MAX_STATIC_BROADCAST_BYTES)),
        _AQE_BROADCAST_THRESHOLD_KEY: spark.conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None)
        or str(threshold),
    }


def _apply_inserts(
    change: Change, accepted: DataFrame, now: datetime
) -> dict[str, DataFrame]:
    """Return each table with its new rows appended, assigning their keys in replay order."""
    admitted_degree_id = F.when(
        does("admit"), facts.admitted_degree(change.draft.next_values)
    )
    # Drop the request's grade and passed columns so they don't override the defaults of new rows.
    requests = accepted.drop("grade", "passed")
    requests = requests.withColumn(
        "degree_id", admitted_degree_id.otherwise(F.col("degree_id"))
    )
    insert_conditions = {
        "degrees": facts.creates_degree(),
        "courses": does("add_course"),
        "students": does("admit"),
        "enrolments": does("enrol"),
        "approvals": does("enrol") & F.col("seen.approval").isNull(),
    }
    futures = {
        name: change.start(partial(number_rows, requests.filter(condition), ["step"]))
        for name, condition in insert_conditions.items()
    }
    inserts = {
        name: prepare_new_rows(change, name, future.result(), now)
        for name, future in futures.items()
    }
    inserts["grade_sheets"] = prepare_new_rows(
        change, "grade_sheets", inserts["enrolments"], now
    )
    store = change.store
    existing = {name: store.table(name) for name in inserts} | {
        "students": store.records("students")
    }
    return {
        name: union_all([df, inserts[name].rows]).select(*df.columns)
        for name, df in existing.items()
    }


def _update_approvals(
    approvals: DataFrame, accepted: DataFrame, now: datetime
) -> DataFrame:
    """Apply each approval's latest ``passed`` value, and set ``passed_at`` if a grade passed it."""
    key_cols = facts.approval_pair()
    status_updates = accepted.select(
        "step", *key_cols, facts.new_passed().alias("passed")
    ).dropna()
    status_updates = latest_per_group(
        status_updates, STUDENT_COURSE_KEY, ["step"], ["passed"]
    ).drop("step")
    passed_by_grade = (
        accepted.filter(does("set_grade") & facts.flips()).select(*key_cols).distinct()
    )
    for source in (
        status_updates,
        passed_by_grade.withColumn("passed_at", timestamp_literal(now)),
    ):
        approvals = update_from(approvals, source, STUDENT_COURSE_KEY).drop("before")
    return approvals


def _write_tables(change: Change, accepted: DataFrame, now: datetime) -> None:
    """Apply inserts, then updates, then deletes. A delete is always a row's last operation."""
    store = change.store
    release_memory(store.spark)
    tables = _apply_inserts(change, accepted, now)

    edits = accepted.filter(does("edit_student"))
    edits = winning_edits(edits, ["step"]).withColumn(
        "reason", F.lit(None).cast("string")
    )
    students = merge_edits(tables["students"], edits).drop("outcome")
    students = with_computed_columns(students, store.definition("students"))
    tables["students"] = materialize(link_contacts(change, students))
    grades = latest_per_group(
        accepted.filter(does("set_grade")), ["sheet_id"], ["step"], ["grade"]
    )
    sheets = update_from(tables["grade_sheets"], grades.drop("step"), ["sheet_id"])
    tables["grade_sheets"] = sheets.drop("before")
    tables["approvals"] = _update_approvals(tables["approvals"], accepted, now)

    # New enrolments always have a grade sheet, so only existing ones can have been withdrawn.
    existing_enrolments = store.table("enrolments").withColumn("term", normalize_term())
    withdrawn = semi_join(
        existing_enrolments, accepted.filter(does("withdraw")), ENROLMENT_KEY
    )
    tables["enrolments"] = tables["enrolments"].join(withdrawn, "enrolment_id", "anti")
    delete_ids = {
        name: accepted.filter(does(action)).select(FULL_SCHEMA[name].id)
        for action, name in TARGETS.items()
    }
    table_defs = tables_in_use(store, FULL_SCHEMA)
    current_tables = {
        table.name: store.table(table.name) for table in table_defs
    } | tables
    for name, df in plan_delete(
        table_defs, current_tables.__getitem__, delete_ids
    ).items():
        tables[name] = df.filter(~is_deleted()).drop(*MARKS)

    release_memory(store.spark)
    write_futures = {name: change.replace(name, df) for name, df in tables.items()}
    add_credits(change, accepted.filter(facts.flips()).select(*facts.approval_pair()))
    change.replace(
        COURSE_COUNTS, count_by(write_futures["enrolments"].result(), ["course_id"])
    )


def replay_all_requests(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Replay all pending requests in arrival order, so each statement sees earlier changes.

    The full schema and all side effects apply: an enrolment creates a grade sheet and an approval,
    a pass earns credits that count in later credit checks, and a released e-mail can be reused. A
    statement is ``accepted`` only if none of its rows has a rejection ``reason``, such as a missing
    target or a 'restricted' delete. Returns one row per new request; the results are also appended
    to ``replay_verdicts``.
    """
    store = Store(spark, input_dir, store_dir)
    result_cols = ["request_id", "load_no", "batch_id", "action", "reason", "accepted"]
    broadcast_conf = _get_safe_broadcast_conf(spark)
    with configured(spark, broadcast_conf), store.change(
        "replay_all_requests"
    ) as change:
        init_sequences(change, *_INSERT_TABLES)
        pending = mark_handled(change, store.input("change_requests").distinct())
        requests = in_arrival_order(pending, store.records)
        change.wait()
        results = settle(requests, store, dict(change.draft.next_values))
        extra_cols = results.drop(*result_cols).columns
        results = change.append("replay_verdicts", results, extra=extra_cols).result()
        _write_tables(change, results.filter("accepted"), resolve_run_time(now))
    return results.select(*result_cols)
