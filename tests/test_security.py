"""Tests for the audit trail and permission reports. All log records are synthetic."""

import shutil
from pathlib import Path

from rollbook.plans.security import permissions
from rollbook.plans.security.audit import FAILED_LOGIN_GROUP, audit_trail
from rollbook.plans.security.objects import object_dependents
from tests.support.tables import values


def make_audit_record(action, qualified_name=None, **columns):
    schema, _, table = (qualified_name or "").partition(".")
    scope = {"schema_name": schema or None, "object_name": table or None}
    return {
        "action": action,
        "action_group": "OTHER",
        "database_name": "main",
        **scope,
        **columns,
    }


def write_audit_log(campus, records):
    campus.deliver(audit_log=[{"record_id": n, **row} for n, row in enumerate(records)])


def test_audit_trail_is_partitioned_by_day_and_appends_each_record_once(campus):
    event_times = [
        "2024-05-02 08:00:00",
        "yesterday",
        "2024-05-01 23:59:59",
        "2024-05-02 09:00:00",
    ]
    failed_logins = [
        make_audit_record("LOGIN_FAILED", action_group=FAILED_LOGIN_GROUP, event_time=t)
        for t in event_times
    ]
    write_audit_log(campus, failed_logins[:2])
    campus.run(audit_trail)
    write_audit_log(campus, failed_logins)

    assert values(campus.run(audit_trail), "record_id") == [(0,), (1,), (2,), (3,)]
    partition_dirs = Path(campus.store_dir, "audit_trail").glob("event_day=*")
    days = sorted(path.name.removeprefix("event_day=") for path in partition_dirs)
    assert days == ["2024-05-01", "2024-05-02", "__HIVE_DEFAULT_PARTITION__"]


def test_audit_trail_ignores_uncommitted_files_from_interrupted_append(
    spark, campus, tmp_path
):
    write_audit_log(
        campus, [make_audit_record("LOGIN_FAILED", action_group=FAILED_LOGIN_GROUP)]
    )
    audit_trail(spark, campus.input_dir, str(tmp_path / "other"))
    task_output_dir = Path(
        campus.store_dir, "audit_trail/_temporary/0/task_1_0001_m_000000"
    )
    shutil.copytree(tmp_path / "other" / "audit_trail", task_output_dir)

    assert values(campus.run(audit_trail), "record_id") == [(0,)]


def test_application_user_can_read_students_only_through_view(campus):
    write_audit_log(
        campus,
        [
            make_audit_record("CREATE", "academic.students", object_type="U"),
            make_audit_record("CREATE", "academic.courses", object_type="U"),
            make_audit_record(
                "CREATE",
                "app.summary",
                object_type="V",
                refers_to=["Academic.Students "],
            ),
            make_audit_record("GRANT", grantee="readers"),
            make_audit_record("GRANT", "app.summary", grantee="reporting"),
            make_audit_record("GRANT", "app", grantee="reporting"),
            make_audit_record("REVOKE", "app.summary", grantee="reporting"),
            make_audit_record("ADD_MEMBER", grantee="portal", role_name="readers"),
            make_audit_record("ADD_MEMBER", grantee="portal", role_name="reporting"),
            make_audit_record("DENY", "academic.students", grantee="portal"),
        ],
    )
    permissions_df = campus.run(permissions.effective_permissions)
    allowed_df = permissions_df.filter("allowed AND grantee != 'readers'")
    assert values(allowed_df, "grantee", "object_name") == [
        ("portal", "courses"),
        ("portal", "summary"),
        ("reporting", "summary"),
    ]
    exposed_df = campus.run(permissions.denied_tables_behind_views)
    assert values(exposed_df) == [
        ("main", "portal", "academic.students", "app.summary", 1)
    ]
    dependents_df = campus.run(object_dependents, target="ACADEMIC.students")
    assert values(dependents_df) == [("main", "app", "summary", "V")]


def test_database_level_grant_applies_to_all_members_and_objects_in_large_database(
    campus,
):
    tables = [
        make_audit_record("CREATE", f"data.t{n}", object_type="U") for n in range(300)
    ]
    members = [
        make_audit_record("ADD_MEMBER", grantee=f"u{n}", role_name="staff")
        for n in range(300)
    ]
    acl_entries = [
        make_audit_record("GRANT", grantee="staff"),
        make_audit_record("DENY", "data", grantee="u7"),
    ]
    write_audit_log(campus, tables + members + acl_entries)
    permissions_df = campus.run(permissions.effective_permissions)
    assert values(permissions_df.groupBy("allowed").count()) == [
        (False, 300),
        (True, 300 * 300),
    ]
