"""Streaming results must match batch results across micro-batch splits and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from rollbook.plain_sql import load_job_sql
from rollbook.streaming.activities import stream_activity_gate
from rollbook.streaming.audit import stream_audit_trail
from rollbook.streaming.events import stream_event_history
from rollbook.streaming.requests import (
    LIVE_COUNTS_TABLE,
    stream_course_counts,
    stream_enroll,
    stream_grade_credits,
)
from tests.support import serial
from tests.support.tables import (
    NOW,
    make_activity,
    to_multiset,
    enrol,
    make_request,
    run_sql,
    values,
)


def assert_up_to_date(campus, job, **options):
    _, expected = run_sql(campus.input_dir, load_job_sql(job))
    assert to_multiset(campus.run(job, **options).collect()) == to_multiset(expected)


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (stream_course_counts, "change_requests"),
        (stream_grade_credits, "change_requests"),
        (stream_event_history, "event_changes"),
        (stream_audit_trail, "audit_log"),
    ],
)
def test_handles_out_of_order_and_duplicate_rows(
    campus, messy, stop_at_commit, job, feed
):
    rows = messy[feed]
    first_batch = rows[0::3]
    second_batch = rows[1::3]
    third_batch = rows[2::3] + rows[:40]
    campus.deliver(**messy | {feed: first_batch})
    if job is stream_grade_credits:
        # A no-op micro-batch does not commit, so add a passing grade to each later batch.
        for n, batch in enumerate((second_batch, third_batch), 9_000):
            campus.deliver(enrolments=[(n, n, 1, "24S1")], grade_sheets=[(n, n, 0)])
            campus.deliver(approvals=[(n, 1, n, False)])
            batch.append(make_request(n, "set_grade", sheet_id=n, grade=80))
    assert_up_to_date(campus, job)

    campus.deliver(**{feed: second_batch})
    campus.deliver(**{feed: third_batch})
    stop_at_commit(campus, job, nth=2, max_files=1)
    assert_up_to_date(campus, job, max_files=1)

    version = campus.store.manifest.version
    assert_up_to_date(campus, job)
    assert campus.store.manifest.version == version


def test_running_stream_picks_up_new_files(spark, school):
    def wait_for_counts(expected):
        deadline = time.monotonic() + 120
        while not (
            school.store.holds(LIVE_COUNTS_TABLE)
            and school.rows(LIVE_COUNTS_TABLE) == expected
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    school.deliver(change_requests=[enrol(1, 1, 2)])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(school.run, stream_course_counts, every="1 second")
        try:
            wait_for_counts([(1, 2), (2, 1)])
            school.deliver(change_requests=[enrol(2, 1, 2, action="withdraw")])
            wait_for_counts([(1, 2)])
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(stream_future.result()) == [(1, 2)]


def stream_loads_with_restart(campus, messy, stop_at_commit, job, feed, **options):
    """Stream the first load, then the full feed (replaying that load) with one restart."""
    campus.deliver(
        **messy | {feed: [row for row in messy[feed] if row["load_no"] == 1]}
    )
    assert_up_to_date(campus, job, whole_through=1, **options)
    campus.deliver(**{feed: messy[feed]})
    options["whole_through"] = max(row["load_no"] for row in messy[feed])
    stop_at_commit(campus, job, **options)
    assert_up_to_date(campus, job, **options)


def group_by_load(batches):
    load_numbers = sorted({load_no for load_no, _ in batches})
    return [
        {key: rows for key, rows in batches.items() if key[0] == n}
        for n in load_numbers
    ]


def test_enrolment_stream_matches_reference_in_all_three_tables(
    campus, messy, stop_at_commit
):
    stream_loads_with_restart(
        campus, messy, stop_at_commit, stream_enroll, "change_requests", now=NOW
    )

    registry = serial.ReferenceRegistry(messy)
    batches = serial.group_into_batches(
        registry.find("change_requests", action="enrol"), "load_no", "batch_id"
    )
    load_results = [
        serial.apply_enrolment_batch(registry, load) for load in group_by_load(batches)
    ]
    for table in ("enrolments", "grade_sheets", "approvals"):
        columns = campus.store.table(table).columns
        expected = [
            [row[column] for column in columns] for row in registry.tables[table]
        ]
        assert to_multiset(campus.rows(table)) == to_multiset(expected), table
    rejected_keys = {
        key
        for result in load_results
        for key, reasons in result.items()
        if any(reasons)
    }
    assert (
        set(campus.rows("refused_enrolments", "load_no", "batch_id")) == rejected_keys
    )


def test_activity_stream_splits_accepted_and_rejected_rows(
    campus, messy, stop_at_commit
):
    stream_loads_with_restart(
        campus, messy, stop_at_commit, stream_activity_gate, "activities"
    )

    registry = serial.ReferenceRegistry(messy | {"activities": []})
    for load in group_by_load(
        serial.group_into_batches(messy["activities"], "load_no", "batch_id")
    ):
        serial.apply_upload_load(registry, load)
    accepted_ids = {(row["activity_id"],) for row in registry.tables["activities"]}
    rejected_ids = {(row["activity_id"],) for row in messy["activities"]} - accepted_ids
    assert campus.rows("activities", "activity_id") == sorted(accepted_ids)
    assert (
        campus.rows("refused_activities", "activity_id") == sorted(rejected_ids) != []
    )


def test_enrolment_batch_split_across_triggers_is_rejected_atomically(school):
    for request in (enrol(1, 1, 1, batch_id=1), enrol(2, 1, 9, batch_id=1)):
        school.deliver(change_requests=[request])
        assert school.run(stream_enroll).isEmpty()

    school.deliver(change_requests=[enrol(3, 1, 1, load_no=2)])
    assert values(school.run(stream_enroll)) == [(1, 1, 2, 1, False)]
    assert len(school.rows("enrolments")) == 2

    assert values(school.run(stream_enroll, whole_through=2))[1] == (2, 3, 1, 0, True)
    assert len(school.rows("enrolments")) == 3


def test_score_cap_ignores_other_rows_of_same_load_across_triggers(campus):
    campus.deliver(activities=[make_activity(1, 1, "60.00", batch_id=1)])
    assert campus.run(stream_activity_gate).isEmpty()
    campus.deliver(activities=[make_activity(2, 1, "60.00", batch_id=1)])
    assert values(campus.run(stream_activity_gate, whole_through=1)) == [
        (1, 1, 2, 0, 120, True)
    ]


def count_rows_written(writes):
    """Return the number of rows written to store tables since the last call and clear `writes`."""
    row_count = sum(
        sum(write.sizes) for write in writes if "tables" in write.folder.parts
    )
    writes.clear()
    return row_count


def test_grade_update_is_incremental_and_idempotent(school, writes):
    school.deliver(
        approvals=[(n, 1, n, False) for n in range(10, 1_000)],
        credit_ledger=[(n, n, 1, 0) for n in range(10, 1_000)],
    )
    for max_rows in (10, 0):
        school.deliver(
            change_requests=[make_request(1, "set_grade", sheet_id=1, grade=90)]
        )
        ledger_df = school.run(stream_grade_credits).filter("student_id = 1")
        assert values(ledger_df) == [(1, 1, 1, 11), (1, 2, 1, 6)]
        assert count_rows_written(writes) <= max_rows


def test_request_writes_only_affected_course_count(campus, writes):
    campus.deliver(enrolments=[(n, 1, n, "24S1") for n in range(500)])
    campus.run(stream_course_counts)
    writes.clear()
    for max_rows in (3, 0):
        campus.deliver(change_requests=[enrol(1, 2, 0)])
        assert values(campus.run(stream_course_counts))[:2] == [(0, 2), (1, 1)]
        assert count_rows_written(writes) <= max_rows
    assert campus.store.manifest.version == 2


def test_small_load_writes_only_affected_sheet_totals(campus, writes):
    campus.deliver(activities=[make_activity(n, n, "1.00") for n in range(500)])
    campus.run(stream_activity_gate, whole_through=1)
    writes.clear()
    campus.deliver(activities=[make_activity(900, 0, "2.00", load_no=2)])
    campus.run(stream_activity_gate, whole_through=2)
    assert count_rows_written(writes) <= 3
    assert campus.rows("sheet_totals")[:2] == [(0, 3), (1, 1)]


def test_late_arriving_change_writes_only_affected_versions(campus, writes):
    def make_event_change(change_id, event_id, day_offset):
        return change_id, event_id, "update", NOW + timedelta(day_offset), "{}", 1

    campus.deliver(
        event_changes=[make_event_change(n, n // 2, n % 2 * 2) for n in range(600)]
    )
    campus.run(stream_event_history)
    writes.clear()
    for max_rows in (6, 0):
        campus.deliver(
            event_changes=[make_event_change(900, 0, 1), make_event_change(901, 1, 3)]
        )
        events_df = campus.run(stream_event_history)[
            "event_id", "change_id", "closed_versions"
        ]
        assert values(events_df)[:3] == [(0, 1, 2), (1, 901, 2), (2, 5, 1)]
        assert count_rows_written(writes) <= max_rows
