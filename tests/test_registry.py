"""Tests for the state of the store after loads, deletes, updates and migrations."""

from decimal import Decimal

import pytest
from rollbook.plans.registry import (
    bulk_updates,
    loading,
    migrations,
    normalising,
    upkeep,
)
from rollbook.plans.registry.doubles import merge_double_enrolments
from rollbook.plans.registry.integrity import check_saved_rules
from rollbook.plans.registry.numbering import assign_identity, assign_sequence
from rollbook.plans.reports.reconciliation import reconcile_ledger
from rollbook.schema.constraints import NotNull, Unique
from tests.support.tables import (
    make_activity,
    make_edit_request,
    enrol,
    make_request,
    student,
    values,
)


def test_built_and_upgraded_store_satisfies_all_saved_constraints(campus, messy):
    campus.deliver(**messy)
    campus.run(loading.build_records_store)
    campus.run(loading.load_academic_tables)
    campus.run(migrations.upgrade_records_schema)
    violation_counts = values(campus.run(check_saved_rules), "table_name", "violations")
    assert ("grade_sheets", 0) in violation_counts
    assert not any(violations for _, violations in violation_counts)


def test_load_quarantines_duplicate_and_invalid_rows_and_overwrites_on_rerun(
    spark, school
):
    school.deliver(
        activities=[make_activity(1, 1, "5.00")] * 3 + [make_activity(2, 9, "5.00")]
    )
    for _ in range(2):
        school.run(loading.load_academic_tables, namespace="loaded")
    assert values(spark.table("loaded.activities"), "activity_id") == [(1,)]
    assert values(spark.table("loaded.credit_ledger")) == [(4, 1, 1, 5)]
    quarantined = school.rows(
        "activities_quarantine", "activity_id", "reason", "row_count"
    )
    assert quarantined == [(1, "repeat", 2), (2, "parent", 1)]


def test_upgrade_saves_only_satisfied_constraints(school):
    school.deliver(course_degrees=[(2, 1)])
    school.run(migrations.upgrade_records_schema)
    definitions = school.store.manifest.definitions
    school.run(migrations.upgrade_records_schema)

    assert school.store.manifest.definitions == definitions
    assert NotNull("degree_id") in school.store.definition("students").constraints
    assert school.store.definition("course_degrees").rules(Unique) == []
    violation = ("listing_key", '{"course_id":2,"degree_id":1}')
    assert school.rows("upgrade_offenders", "rule", "row") == [violation] * 2


def test_duplicate_enrolments_are_merged_without_losing_scores(school, stop_at_commit):
    school.deliver(
        enrolments=[(3, 1, 1, "24s1 "), (4, 1, 1, " 24S1")],
        grade_sheets=[(3, 3, 9)],
        activities=[
            make_activity(7, 3, "5.00"),
            make_activity(8, 3, "1.00", enrolment_id=None),
        ],
    )
    stop_at_commit(school, merge_double_enrolments)
    assert values(school.run(merge_double_enrolments)) == [
        ("activities", 7, 3, 1),
        ("enrolments", 3, 3, 1),
        ("grade_sheets", 3, 3, 1),
    ]
    tables = school.store.manifest.tables
    assert school.run(merge_double_enrolments).isEmpty()
    assert school.store.manifest.tables == tables
    assert school.rows("enrolments", "enrolment_id") == [(1,), (2,), (4,)]
    assert school.rows("grade_sheets")[2] == (3, 1, 9)
    assert school.rows("activities", "enrolment_id", "sheet_id") == [(None, 3), (1, 3)]
    assert school.rows("course_counts") == [(1, 3)]
    assert "enrolments" in school.store.manifest.definitions


@pytest.mark.parametrize(
    ("credits", "outcome", "stored"),
    [
        ([5] * 10, "applied", [6] * 10),
        ([5] * 11, "too_many", [5] * 11),
        ([5, 10], "check_failed", [5, 10]),
    ],
)
def test_guarded_update_writes_only_when_applied(campus, credits, outcome, stored):
    campus.deliver(
        courses=[
            (n, f"Big DATA {n}", course_credits, n)
            for n, course_credits in enumerate(credits)
        ]
    )
    result_df = campus.run(bulk_updates.guarded_update)
    expected = [(course_credits,) for course_credits in stored]
    assert campus.store.manifest.figures == {
        "outcome": outcome,
        "rows_matched": len(credits),
    }
    assert campus.rows("courses", "credits") == values(result_df, "credits") == expected


def test_guarded_update_accepts_custom_pattern_rate_and_limit(school):
    school.run(
        bulk_updates.guarded_update, pattern="LOG", rate=Decimal("0.5"), max_rows=1
    )
    assert school.rows("courses", "course_id", "credits") == [(1, 9), (2, 8)]


@pytest.mark.parametrize(("keep", "kept"), [("start", 3), ("light", 4), ("medium", 5)])
def test_staged_update_commits_up_to_named_savepoint(campus, keep, kept):
    campus.deliver(courses=[(1, "Logic", 3, 1000)])
    campus.run(bulk_updates.staged_update, keep=keep)
    assert campus.rows("courses") == [(1, "Logic", kept, 1000, None, None, None)]


def test_rejected_degree_leaves_ages_unchanged_and_records_violations(school):
    school.deliver(students=[student(3, degree_id=2), student(4, degree_id=2, age=255)])
    school.run(bulk_updates.apply_or_reject)
    assert school.rows("students", "student_id", "age") == [
        (1, 21),
        (2, 21),
        (3, 20),
        (4, 255),
    ]
    assert school.rows("age_violations") == [(2, 4, 255)]


def test_identity_keys_continue_across_loads(campus):
    campus.deliver(activities=[make_activity(9, 1, None), make_activity(5, 1, None)])
    campus.run(assign_identity)
    campus.deliver(
        activities=[make_activity(5, 1, None), make_activity(1, 1, None, load_no=2)]
    )
    assert values(campus.run(assign_identity), "new_id", "activity_id") == [
        (1, 5),
        (2, 9),
        (3, 1),
    ]


def test_invalid_array_elements_are_quarantined(campus):
    levels = ["B2", "C1", None, "x" * 21]
    languages = [{"language": "es", "level": level} for level in levels] + [None]
    handles = [None, {"twitter": "x" * 51}]
    campus.deliver(students=[student(1, languages=languages, handles=handles)])
    campus.run(normalising.split_student_languages)
    campus.run(normalising.split_student_handles)

    reasons = [(1, "repeat"), (2, "null"), (3, "length"), (4, "null")]
    assert campus.rows("student_languages_quarantine", "place", "reason") == reasons
    assert campus.rows("student_handles_quarantine", "reason") == [("length",)]


def test_maintenance_jobs_repair_data_and_are_idempotent(school):
    school.deliver(
        courses=[(3, "Optics", 4, 1002, 2)],
        enrolments=[(3, 1, 3, "24s1 ")],
        approvals=[(3, 2, 1, True), (4, 3, 1, True)],
    )
    for job in (
        upkeep.normalise_terms,
        upkeep.list_courses_under_owner,
        upkeep.repair_ledger,
    ):
        assert not school.run(job).isEmpty()
        assert school.run(job).isEmpty()
    assert school.run(reconcile_ledger).isEmpty()

    compacted_df = school.run(upkeep.write_table, table="credit_ledger")
    assert values(compacted_df) == [(4, 1, 1, 8), (5, 1, 2, 4)]
    assert len(school.store.files_of("credit_ledger").folders) == 1
