"""Tests for the persisted event tables."""

from datetime import datetime

from rollbook.functions.times import OPEN_END
from rollbook.plans.events import history
from tests.support.tables import JobHarness, values

OUTPUT_TABLES = (history.CURRENT, history.HISTORY, history.DELETES, history.QUARANTINE)


def day(day_of_month):
    return datetime(2024, 5, day_of_month)


def test_versions_are_persisted_and_support_point_in_time_queries(campus):
    # The fifth payload is deliberately truncated.
    campus.deliver(
        event_changes=[
            (1, 1, "insert", day(2), "[1]", 1),
            (2, 1, "update", day(4), "[2]", 1),
            (3, 1, "delete", day(6), None, 1),
            (4, 2, "insert", day(9), "{}", 1),
            (5, 2, "update", day(10), "{", 1),
        ]
    )
    for _ in range(2):
        campus.run(history.version_events)

    assert campus.rows("events") == [(4, 2, "{}", day(9), OPEN_END)]
    assert campus.rows("event_history", "payload", "valid_to") == [
        ("[1]", day(4)),
        ("[2]", day(6)),
    ]
    assert campus.rows("event_changes_quarantine", "change_id") == [(5,)]
    for day_of_month, payloads in {1: [], 3: [("[1]",)], 4: [("[2]",)], 6: []}.items():
        assert (
            values(
                campus.run(history.events_as_of, moment=day(day_of_month)), "payload"
            )
            == payloads
        )


def test_incremental_merge_matches_full_rebuild_and_is_idempotent(
    spark, campus, messy, tmp_path
):
    rebuilt = JobHarness(spark, tmp_path / "rebuilt")
    rebuilt.deliver(event_changes=messy["event_changes"])
    rebuilt.run(history.version_events)

    for load_numbers in ({1}, {2, 3}):
        campus.deliver(
            event_changes=[
                r for r in messy["event_changes"] if r["load_no"] in load_numbers
            ]
        )
        campus.run(history.merge_event_history)
    assert campus.run(history.merge_event_history).isEmpty()

    for table in OUTPUT_TABLES:
        assert campus.rows(table) == rebuilt.rows(table), table
