"""Test that replaying change requests is equivalent to applying them serially."""

import logging

import pytest

from rollbook.plans.replay import applying
from rollbook.plans.replay.applying import replay_all_requests
from rollbook.schema.university import BASE_SCHEMA
from rollbook.session import configured
from rollbook.sources.scratch import materialize
from tests.support import serial
from tests.support.messy import COURSES, SHEETS, STUDENTS, generate_messy_tables
from tests.support.sessions import get_physical_plan
from tests.support.tables import (
    NOW,
    to_multiset,
    make_edit_request,
    enrol,
    make_request,
    student,
    values,
)

COMPARED_COLUMNS = {
    "degrees": ["degree_id", "degree_name"],
    "courses": BASE_SCHEMA["courses"].columns,
    "students": [
        "student_id",
        "first_name",
        "last_name",
        "email",
        "age",
        "active",
        "degree_id",
    ],
    "enrolments": ["enrolment_id", "student_id", "course_id", "term"],
    "grade_sheets": ["sheet_id", "enrolment_id", "grade"],
    "approvals": [
        "approval_id",
        "student_id",
        "course_id",
        "passed",
        "created_at",
        "passed_at",
    ],
    "credit_ledger": ["student_id", "degree_id", "total_credits"],
}


def names_only_stored_keys(row):
    max_ids = {"student_id": STUDENTS, "course_id": COURSES, "sheet_id": SHEETS}
    return all((row.get(key) or 0) <= max_id for key, max_id in max_ids.items())


@pytest.mark.parametrize(
    ("seed", "keep"), [(1, None), (2, None), (3, names_only_stored_keys)]
)
@pytest.mark.usefixtures("spread_out")
def test_outcomes_and_tables_match_serial_execution(campus, seed, keep):
    tables = generate_messy_tables(seed)
    tables["change_requests"] = list(filter(keep, tables["change_requests"]))
    campus.deliver(**tables)
    registry = serial.ReferenceRegistry(tables)

    outcomes_df = campus.run(replay_all_requests, now=NOW)

    assert to_multiset(
        values(outcomes_df, "request_id", "reason", "accepted")
    ) == to_multiset(serial.replay_serially(registry))
    for table, columns in COMPARED_COLUMNS.items():
        expected = [
            [row[column] for column in columns] for row in registry.tables[table]
        ]
        assert to_multiset(campus.rows(table, *columns)) == to_multiset(expected), table


def test_requests_see_keys_and_credits_from_earlier_requests(campus):
    applicant = student(1, degree_name="Law")
    campus.deliver(
        degrees=[(1, "Law")],
        courses=[(1, "Basics", 4, 1000, 1, None, 0), (2, "Advanced", 6, 1001, 1, 1, 5)],
        course_degrees=[(1, 1)],
        change_requests=[
            enrol(1, 1, 1),
            make_request(2, "admit", person=applicant),
            enrol(3, 1, 1),
            make_request(4, "set_grade", sheet_id=1, grade=80),
            enrol(5, 1, 2),
            make_request(6, "delete_student", student_id=1),
        ],
    )

    outcomes_df = campus.run(replay_all_requests, now=NOW)

    reasons = [reason for _, reason in values(outcomes_df, "request_id", "reason")]
    assert reasons == ["student", None, None, None, "credits", "restricted"]
    assert campus.run(replay_all_requests, now=NOW).isEmpty()
    assert campus.rows("credit_ledger") == [(1, 1, 1, 4)]
    assert campus.rows("course_counts") == [(1, 1)]


def test_later_iterations_process_only_unresolved_requests(campus, writes):
    """Each dependent edit claims the email address released by the previous one."""
    dependent_edits = [
        make_edit_request(n, n, email=f"s{n - 1}@example.com") for n in (1, 2, 3)
    ]
    independent_edits = [make_edit_request(n, n, age=30) for n in range(10, 400)]
    campus.deliver(
        students=[student(n) for n in range(1, 400)],
        change_requests=dependent_edits + independent_edits,
    )

    assert campus.run(replay_all_requests).filter("NOT accepted").isEmpty()

    state_writes = [write for write in writes if "asks_anew" in write.columns]
    assert sum(state_writes[0].sizes) == len(dependent_edits + independent_edits)
    assert state_writes[1:] and all(
        sum(write.sizes) <= len(dependent_edits) for write in state_writes[1:]
    )
    assert sum(write.folder.exists() for write in state_writes) <= 2


def test_safe_broadcast_conf_prevents_broadcasting_underestimated_key_column(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    unused_columns = [f"CAST(NULL AS string) AS unused_{i}" for i in range(10)]
    wide_df = materialize(
        spark.range(600_000).selectExpr("xxhash64(id) AS id", *unused_columns)
    )

    def get_join_plan():
        joined_df = spark.range(10).join(wide_df.select("id"), "id", "anti")
        assert len(joined_df.collect()) == 10
        return get_physical_plan(joined_df)

    with configured(spark, applying._get_safe_broadcast_conf(spark)):
        assert "Broadcast" not in get_join_plan()
    assert "Broadcast" in get_join_plan()
