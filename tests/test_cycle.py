"""Test the academic cycle against a row-by-row reference implementation."""

from datetime import datetime

from rollbook.plans.academic import cycle
from rollbook.plans.academic.cycle import run_academic_cycle
from tests.support import serial
from tests.support.tables import NOW, make_activity, to_multiset, values

# Activity load numbers per term in the generated test data.
CALENDAR = {"23S2": [1, 2], "24S1": [5], "upcoming": []}


def run_reference_cycle(tables):
    registry = serial.ReferenceRegistry(tables | {"activities": []})
    uploads = serial.group_into_batches(tables["activities"], "load_no", "batch_id")
    forms = serial.group_into_batches(
        registry.find("change_requests", action="enrol"), "batch_id"
    )

    def is_valid_activity(row):
        return (
            None not in (row["activity_name"], row["starts_at"], row["sheet_id"])
            and not serial.exceeds_length(row["activity_name"], 50)
            and not serial.exceeds_length(row["description"], 150)
            and (row["ends_at"] or row["starts_at"]) >= row["starts_at"]
            and registry.find("enrolments", enrolment_id=row["enrolment_id"])
        )

    def get_totals():
        credits = sum(row["total_credits"] for row in registry.tables["credit_ledger"])
        return (
            len(registry.tables["enrolments"]),
            len(registry.tables["activities"]),
            credits,
        )

    term_metrics = []
    for term, loads in CALENDAR.items():
        totals_before = get_totals()
        later_terms = {code for code in ("24s1", "24s2") if code > term.lower()}
        due_forms = [
            f
            for f, rows in forms.items()
            if not later_terms & {serial.normalise_text(r["term"]) for r in rows}
        ]
        serial.apply_enrolment_batch(
            registry, {form: forms.pop(form) for form in due_forms}
        )
        for load_no in loads:
            load = {
                upload: rows for upload, rows in uploads.items() if upload[0] == load_no
            }
            serial.apply_upload_load(registry, load, is_valid_activity)
        if loads:
            serial.close(registry)
        term_metrics.append(
            (
                term,
                *(
                    new - old
                    for new, old in zip(get_totals(), totals_before, strict=True)
                ),
            )
        )
    return registry, term_metrics


def test_interrupted_cycle_resumes_and_matches_reference(campus, messy, stop_at_commit):
    campus.deliver(**messy)
    registry, expected = run_reference_cycle(messy)

    stop_at_commit(campus, run_academic_cycle, nth=3, now=NOW)
    terms_df = campus.run(run_academic_cycle, now=NOW)

    assert (
        values(terms_df, "term", "enrolled", "activities_accepted", "credits_added")
        == expected
    )
    assert all(expected[0]) and all(expected[1])
    columns_by_table = {
        "enrolments": ["enrolment_id", "student_id", "course_id", "term"],
        "grade_sheets": ["sheet_id", "grade"],
        "approvals": ["approval_id", "passed", "passed_at"],
        "credit_ledger": ["student_id", "degree_id", "total_credits"],
    }
    for table, columns in columns_by_table.items():
        expected_rows = [
            [row[column] for column in columns] for row in registry.tables[table]
        ]
        assert to_multiset(campus.rows(table, *columns)) == to_multiset(
            expected_rows
        ), table


def test_load_is_assigned_to_its_most_frequent_activity_term(campus):
    autumn = {"starts_at": datetime(2023, 10, 1)}
    campus.deliver(
        activities=[
            *(make_activity(n, 1, None, **autumn) for n in (1, 2)),
            *[make_activity(3, 1, None)] * 3,
            make_activity(4, 1, None, load_no=2, **autumn),
            make_activity(5, 1, None, load_no=2),
            make_activity(6, 1, None, load_no=3, starts_at=None),
        ]
    )
    loads_by_term = cycle._group_loads_by_term(campus.store.input("activities"), NOW)
    assert loads_by_term == {"23S2": [1], "24S1": [2], "24S2": [3]}


def test_activities_are_staged_once_and_joined_to_enrolments_once_per_term(
    school, writes
):
    activities = [make_activity(n, 1, "40", load_no=n) for n in (1, 2, 3)]
    school.deliver(
        activities=[
            *activities,
            activities[0],
            make_activity(4, 2, "10", enrolment_id=9),
        ]
    )

    terms_df = school.run(run_academic_cycle, now=NOW)

    assert values(terms_df, "term", "activities", "activities_accepted")[0] == (
        "24S1",
        4,
        2,
    )
    violations = school.rows("activity_offences", "activity_id", "reason")
    assert violations == [(3, "cap"), (4, "enrolment")]
    assert (
        sum(
            "stored_sum" in write.columns and "reason" in write.columns
            for write in writes
        )
        == 3
    )
    assert sum(write.columns == ["enrolment_id"] for write in writes) == 1
