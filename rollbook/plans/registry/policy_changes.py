"""Student edits and deletes, applied in request order and subject to the row filter.

Whether a request is rejected never depends on the outcome of other requests. Order therefore
matters only for each student's terminal request: a delete, or an edit that hides the student.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label, is_true
from rollbook.functions.numbers import zero_if_null
from rollbook.functions.text import folded
from rollbook.operators.changes import with_computed_columns
from rollbook.operators.checks import reject_where
from rollbook.operators.joins import flag_parent_exists, lookup, semi_join, union_all
from rollbook.plans.inbox import ARRIVAL_ORDER, claim_pending_requests
from rollbook.plans.registry.contacts import link_contacts
from rollbook.plans.registry.deletes import delete_rows, forbidden_deletes
from rollbook.plans.registry.student_edits import edit_fault, merge_edits, winning_edits
from rollbook.plans.reports.views import set_row_filter
from rollbook.schema.university import BASE_SCHEMA
from rollbook.sources.scratch import materialize
from rollbook.store import Store


def _is_delete() -> Column:
    return F.col("action") == "delete_student"


def _updates_field(field: str) -> Column:
    return ~_is_delete() & is_true(F.array_contains("named_fields", field))


def _reject_email_conflicts(requests: DataFrame, students: DataFrame) -> DataFrame:
    """Reject requests for an 'email' that another stored student had or requested earlier."""
    requests = requests.withColumn("email_key", folded("email"))
    requested_emails = requests.filter(_updates_field("email") & F.col("stored"))
    requested_emails = requested_emails.select(
        "email_key", "student_id", *ARRIVAL_ORDER
    )
    existing_emails = students.select(folded("email").alias("email_key"), "student_id")
    # Existing e-mails have a null arrival order, so they sort before every request.
    claims = union_all(
        [
            requested_emails,
            semi_join(
                existing_emails, requested_emails, ["email_key"], nulls_match=True
            ),
        ]
    )
    sort_key = F.struct(*ARRIVAL_ORDER, "student_id")
    owners = claims.groupBy("email_key").agg(
        F.min(sort_key)["student_id"].alias("owner")
    )
    first_conflicts = (
        lookup(claims, owners, ["email_key"], "inner", nulls_match=True)
        .filter(F.col("student_id") != F.col("owner"))
        .groupBy("email_key")
        .agg(F.min(sort_key).alias("contested_since"))
    )
    joined = lookup(requests, first_conflicts, ["email_key"], nulls_match=True)
    has_conflict = _updates_field("email") & (sort_key >= F.col("contested_since"))
    return reject_where(joined, "email", has_conflict).drop(
        "email_key", "contested_since"
    )


def _with_outcomes(requests: DataFrame, enabled: bool) -> DataFrame:
    """Add each request's ``outcome``, given the first request that deletes or hides its student."""
    hides_student = F.lit(enabled) & _updates_field("active") & ~F.col("active")
    sort_key = F.struct(*ARRIVAL_ORDER, _is_delete().alias("deletes"))
    terminal_requests = requests.filter(
        F.col("reachable") & F.col("reason").isNull() & (_is_delete() | hides_student)
    )
    is_after_terminal = sort_key > F.col("end")
    outcome = first_matching_label(
        {
            "missing": F.col("stored").isNull()
            | (is_after_terminal & F.col("end.deletes")),
            "hidden": ~F.col("reachable") | is_after_terminal,
            "refused": F.col("reason").isNotNull(),
            "deleted": _is_delete(),
        },
        otherwise="updated",
    )
    first_terminal = terminal_requests.groupBy("student_id").agg(
        F.min(sort_key).alias("end")
    )
    joined = lookup(requests, first_terminal, ["student_id"])
    return joined.withColumn("outcome", outcome).drop("end", "stored", "reachable")


def change_students_under_policy(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    enabled: bool = True
) -> DataFrame:
    """Apply student edits and deletes in arrival order, with the row filter set to ``enabled``.

    Each request's outcome is 'missing', 'hidden', 'refused', 'updated' or 'deleted'. Hidden
    students cannot be modified, so deactivation is irreversible while the filter is on. Their
    e-mails still count towards uniqueness. Deletes cascade to enrolments, languages and handles.

    Returns one row per new request. Unapplied requests are stored in ``unapplied_student_changes``.
    """
    store = Store(spark, input_dir, store_dir)
    students = store.records("students")
    enrolments = store.table("enrolments")
    is_visible = (is_true("active") | F.lit(not enabled)).alias("reachable")
    student_status = students.select(
        "student_id", F.lit(True).alias("stored"), is_visible
    )
    outcome = F.col("outcome")
    with store.change("change_students_under_policy") as change:
        set_row_filter(change, enabled=enabled)
        requests = claim_pending_requests(change, "edit_student", "delete_student")
        validated = lookup(
            requests.select("*", "person.*").drop("person"),
            student_status,
            ["student_id"],
        )
        validated = materialize(
            validated.withColumn("reason", F.when(~_is_delete(), edit_fault()))
        )
        ids_to_delete = validated.filter(_is_delete()).select("student_id")
        restricted_ids = forbidden_deletes(store, "students", ids_to_delete)
        if restricted_ids is not None:
            validated = flag_parent_exists(
                validated, restricted_ids, "student_id", "forbidden"
            )
            validated = reject_where(
                validated, "restricted", _is_delete() & F.col("forbidden")
            ).drop("forbidden")
        validated = materialize(
            _with_outcomes(_reject_email_conflicts(validated, students), enabled)
        )
        unapplied = validated.filter(~outcome.isin("updated", "deleted"))
        change.append("unapplied_student_changes", unapplied)

        edits = winning_edits(validated.filter(outcome == "updated"), ARRIVAL_ORDER)
        edited = merge_edits(
            students, edits.withColumn("reason", F.lit(None).cast("string"))
        )
        edited = with_computed_columns(
            edited.drop("outcome"), store.definition("students")
        )
        deleted_keys = {
            "students": validated.filter(outcome == "deleted").select("student_id")
        }
        delete_rows(
            change, BASE_SCHEMA, deleted_keys, students=link_contacts(change, edited)
        )
    removed_counts = (
        semi_join(enrolments, deleted_keys["students"], ["student_id"])
        .groupBy("student_id")
        .count()
    )
    enrolments_removed = zero_if_null(
        F.when(outcome == "deleted", F.col("count"))
    ).alias("enrolments_removed")
    return lookup(validated, removed_counts, ["student_id"]).select(
        "request_id", "outcome", enrolments_removed
    )
