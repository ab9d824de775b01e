"""Tests for the row filter policy and catalog registration. All personal data is synthetic."""

import pytest
from rollbook.plans.registry.integrity import check_rule
from rollbook.plans.registry.policy_changes import change_students_under_policy
from rollbook.plans.replay.applying import replay_all_requests
from rollbook.plans.reports import views
from tests.support.tables import make_edit_request, make_request, student, values


@pytest.fixture
def with_inactive(school):
    school.deliver(
        students=[student(3, active=False, age=15)], enrolments=[(3, 3, 1, "24S1")]
    )
    return school


@pytest.mark.parametrize(
    ("enabled", "outcomes", "names"),
    [
        (
            True,
            "hidden refused updated hidden deleted missing",
            ["Ana Lago1", "Ana Lago3"],
        ),
        (
            False,
            "updated refused updated updated deleted missing",
            ["Eva Lago3", "Luz Lago1"],
        ),
    ],
)
def test_changes_apply_in_order_with_policy_enabled_or_disabled(
    with_inactive, enabled, outcomes, names
):
    school = with_inactive
    school.deliver(
        change_requests=[
            make_edit_request(1, 3, first_name="Eva"),
            make_edit_request(2, 1, active=False, email="S3@example.com"),
            make_edit_request(3, 1, active=False),
            make_edit_request(4, 1, first_name="Luz"),
            make_request(5, "delete_student", student_id=2),
            make_edit_request(6, 2),
        ]
    )
    result = values(school.run(change_students_under_policy, enabled=enabled))
    assert result == [
        (n, outcome, int(n == 5)) for n, outcome in enumerate(outcomes.split(), 1)
    ]
    assert school.run(change_students_under_policy, enabled=enabled).isEmpty()
    assert school.rows("students", "full_name") == [(name,) for name in names]
    assert school.rows("enrolments", "student_id") == [(1,), (3,)]


def test_register_names_restores_view_alias_and_function_in_new_catalog(
    spark, with_inactive
):
    school = with_inactive
    school.run(views.row_filter_policy, namespace="lost")
    school.run(views.student_summary, namespace="lost_app", base_namespace="lost")
    for drop_target in ("NAMESPACE lost CASCADE", "NAMESPACE lost_app CASCADE"):
        spark.sql(f"DROP {drop_target}")
    spark.sql("DROP TEMPORARY FUNCTION active_row")

    school.store.register_names()

    assert spark.table("lost_app.student_summary").count() == 2
    assert spark.table("lost.registrations").count() == 3
    assert spark.sql("SELECT * FROM active_row(true)").count() == 1
