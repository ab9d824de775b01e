"""Registry walkthrough and validation boundary cases, checked against hand-computed results."""

from rollbook.plans.academic.activities import (
    activity_cap_gate,
    activity_cap_gate_strict,
)
from rollbook.plans.academic.closing import close_term
from rollbook.plans.academic.gates import credit_gate, credit_gate_strict
from rollbook.plans.events.payloads import event_json_fields
from rollbook.plans.registry.loading import build_records_store
from rollbook.plans.registry.migrations import migrate_course_columns
from tests.support.tables import make_activity, enrol, student, values


def test_credit_validation_boundary_cases(campus):
    at_minimum, below_minimum, no_balance, below_in_other_degree = student_ids = (
        1,
        2,
        3,
        4,
    )
    campus.deliver(
        courses=[(1, "Ethics", 8, 1000, 1, None, 10)],
        students=[student(n) for n in student_ids],
        credit_ledger=[
            (1, at_minimum, 1, 10),
            (2, below_minimum, 1, 9),
            (3, below_in_other_degree, 1, 20),
            (4, below_in_other_degree, 2, 3),
        ],
        change_requests=[enrol(n, n, 1) for n in student_ids],
    )
    assert values(campus.run(credit_gate), "request_id") == [
        (below_minimum,),
        (below_in_other_degree,),
    ]
    strict_df = campus.run(credit_gate_strict).filter("flagged")
    assert values(strict_df, "request_id") == [(below_minimum,), (no_balance,)]


def test_score_cap_validation_boundary_cases(campus):
    second_load = [
        make_activity(n, 1, score, load_no=2)
        for n, score in ((2, "40.00"), (3, "40.01"))
    ]
    same_batch = [make_activity(n, 2, "60.00", batch_id=9) for n in (4, 5)]
    campus.deliver(activities=[make_activity(1, 1, "60.00"), *second_load, *same_batch])
    assert values(campus.run(activity_cap_gate), "batch_id") == [(3,)]
    strict_df = campus.run(activity_cap_gate_strict)
    assert values(strict_df, "batch_id", "missed_by_row_rule") == [
        (3, False),
        (9, True),
    ]


def test_credits_are_awarded_once_per_course_and_summed_across_courses(school):
    school.deliver(
        enrolments=[(3, 1, 1, "23S2"), (4, 1, 2, "24S1")],
        grade_sheets=[(3, 3, 0), (4, 4, 0)],
        approvals=[(3, 2, 1, False)],
        activities=[
            make_activity(sheet_id, sheet_id, "61.00") for sheet_id in (1, 3, 4)
        ],
    )
    assert values(school.run(close_term)) == [(1, 1, 14, 19), (1, 2, 6, 6)]
