"""Tests for the academic jobs' outputs, failure recovery and idempotency."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rollbook.plans.academic import closing
from rollbook.plans.academic.activities import purge_ended_activities, record_activities
from rollbook.plans.academic.grading import post_grades
from tests.support.tables import NOW, make_activity, enrol, make_request, values

LEDGER_AFTER_PASS = [(4, 1, 1, 11), (5, 1, 2, 6)]
PASSING_SCORES = [make_activity(1, 1, "30.00"), make_activity(2, 1, "31.00")]


def test_close_term_writes_grades_approvals_and_credits_exactly_once(
    school, stop_at_commit
):
    school.deliver(activities=[*PASSING_SCORES, make_activity(3, 2, None)])
    stop_at_commit(school, closing.close_term)
    assert school.rows("credit_ledger") == [(4, 1, 1, 5)]

    assert values(school.run(closing.close_term, now=NOW)) == [
        (1, 1, 6, 11),
        (1, 2, 6, 6),
    ]
    assert values(school.run(closing.close_term)) == [(1, 1, 0, 11), (1, 2, 0, 6)]

    assert school.rows("grade_sheets") == [(1, 1, 61), (2, 2, 70)]
    assert school.rows("approvals") == [
        (1, 1, 1, True, None, NOW),
        (2, 1, 2, False, None, None),
    ]
    assert school.rows("credit_ledger") == LEDGER_AFTER_PASS


def test_sync_grades_truncates_scores_and_caps_their_sum(school):
    scores = [(1, "30.99"), (1, "30.99"), (2, "60.00"), (2, "60.00")]
    school.deliver(
        activities=[make_activity(n, *score) for n, score in enumerate(scores)]
    )
    school.run(closing.sync_grades)
    assert school.rows("grade_sheets") == [(1, 1, 60), (2, 2, 100)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (closing.close_term, [(1, 1, 0, 5)]),
        (closing.sync_grades, [(1, 61, 0, False), (2, -1, 70, False)]),
        (
            closing.approve_courses,
            [(1, 1, 1, False, None, False), (2, 2, 1, False, None, False)],
        ),
        (closing.term_rollover, [(1, 5, 5, True, True, True)]),
    ],
)
def test_negative_sheet_total_rejects_all_updates(school, job, expected):
    school.deliver(
        activities=[*PASSING_SCORES, make_activity(3, 2, "-1.00")],
        change_requests=[enrol(1, 1, 2)],
    )
    assert values(school.run(job)) == expected
    assert school.rows("negative_sheets", "sheet_id", "points") == [(2, -1)]
    assert school.rows("grade_sheets") == [(1, 1, 0), (2, 2, 70)]
    assert school.rows("credit_ledger") == [(4, 1, 1, 5)]


def test_pass_uses_current_timestamp_and_is_not_revoked(school):
    school.deliver(activities=[*PASSING_SCORES, make_activity(9, 99, "-5.00")])
    started = datetime.now()
    school.run(closing.approve_courses)
    finished = datetime.now()
    school.deliver(activities=[make_activity(3, 1, "-21.00")])
    school.run(closing.close_term)

    assert school.rows("grade_sheets")[0] == (1, 1, 40)
    assert (
        started
        <= school.rows("approvals", "approval_id", "passed_at")[0][1]
        <= finished
    )
    assert school.rows("credit_ledger") == LEDGER_AFTER_PASS


def test_rollover_rerun_after_close_returns_same_comparison(school):
    scores = [*PASSING_SCORES, make_activity(3, 2, "70.00")]
    school.deliver(activities=scores, change_requests=[enrol(1, 2, 2)])
    for _ in range(2):
        assert values(school.run(closing.term_rollover)) == [
            (1, None, 6, False, True, True)
        ]


def test_overwritten_passing_grade_still_passes_and_awards_credits_once(school):
    requests = [
        make_request(n, "set_grade", sheet_id=1, grade=g)
        for n, g in enumerate([80, 40, 101], 1)
    ]
    school.deliver(change_requests=requests)

    assert values(school.run(post_grades, now=NOW)) == [(1, 0, 40, 2, True, 12)]
    assert school.run(post_grades).isEmpty()

    assert school.rows("grade_sheets") == [(1, 1, 40), (2, 2, 70)]
    assert school.rows("approvals", "passed", "passed_at") == [
        (False, None),
        (True, NOW),
    ]
    assert school.rows("credit_ledger") == LEDGER_AFTER_PASS
    assert school.rows("refused_grades", "request_id", "reason") == [(3, "grade")]


def test_record_activities_processes_each_load_exactly_once(school):
    def write_load(load_no, *scores):
        scores_with_ids = enumerate(scores, 10 * load_no)
        school.deliver(
            activities=[
                make_activity(n, 1, s, load_no=load_no) for n, s in scores_with_ids
            ]
        )

    def run_job():
        return values(
            school.run(record_activities), "activity_id", "stored_sum", "reason"
        )

    write_load(1, "60.00")
    write_load(2, "30.00", "40.01", None)
    assert run_job() == [(20, 60, None), (21, 60, "cap"), (22, 60, None)]
    assert run_job() == []
    write_load(3, "10.00")
    write_load(4, "0.01")
    assert run_job() == [(30, 90, None), (40, 100, "cap")]

    assert school.rows("activities", "activity_id") == [(10,), (20,), (22,), (30,)]
    rejected_rows = school.rows("refused_activities", "score", "reasons")
    assert rejected_rows == [(Decimal("0.01"), ["cap"]), (Decimal("40.01"), ["cap"])]


def test_missing_starts_at_defaults_to_now_but_null_is_rejected(school):
    school.deliver(activities=[make_activity(1, 1, "5.00", starts_at=None)])
    assert values(school.run(record_activities, now=NOW), "reason") == [("null",)]

    school.deliver(activities=[make_activity(2, 1, "5.00", load_no=2)])
    part_path = f"{school.input_dir}/activities.parquet/part-2.parquet"
    pq.write_table(pq.read_table(part_path).drop_columns("starts_at"), part_path)
    school.run(record_activities, now=NOW)
    assert school.rows("activities", "activity_id", "starts_at") == [(2, NOW)]


@pytest.mark.parametrize("lacking", [1, 2])
def test_files_in_one_load_can_have_different_schemas(school, lacking):
    for activity_id in (1, 2):
        school.deliver(activities=[make_activity(activity_id, 1, "1.00")])
    part_path = f"{school.input_dir}/activities.parquet/part-{lacking}.parquet"
    pq.write_table(
        pq.read_table(part_path).drop_columns(["score", "starts_at"]), part_path
    )
    school.run(record_activities, now=NOW)
    stored_rows = school.rows("activities", "score", "starts_at", "activity_id")
    assert stored_rows == [(None, NOW, lacking), (1, datetime(2024, 3, 1), 3 - lacking)]


def test_purge_reports_deleted_count_and_reduces_sheet_total(school):
    ended_activity = make_activity(1, 1, "90.00", ends_at=datetime(2024, 4, 1))
    school.deliver(
        activities=[ended_activity, ended_activity, make_activity(2, 1, "5.00")]
    )
    school.run(record_activities)
    for expected_deleted in (1, 0):
        assert values(
            school.run(purge_ended_activities, cutoff=NOW), "activity_id"
        ) == [(2,)]
        assert school.store.manifest.figures == {"rows_deleted": expected_deleted}

    school.deliver(activities=[make_activity(3, 1, "90.00", load_no=2)])
    assert values(school.run(record_activities), "activity_id", "stored_sum") == [
        (3, 5)
    ]
