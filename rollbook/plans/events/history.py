"""Event version history (SCD Type 2).

``events`` holds the current version of each event, valid until 9999-12-31, and ``event_history``
holds the closed versions. ``event_deletes`` stores tombstones so that a late-arriving change can be
ordered before a delete. Invalid changes are written to ``event_changes_quarantine``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label
from rollbook.functions.payloads import json_value
from rollbook.functions.text import folded
from rollbook.functions.times import OPEN_END, timestamp_literal, format_timestamp
from rollbook.operators.joins import union_all
from rollbook.operators.versions import merge_versions, state_as_of, with_valid_to
from rollbook.plans.events.payloads import EVENT_FIELDS, is_valid_change
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.store import Change, Store

CURRENT = "events"
HISTORY = "event_history"
DELETES = "event_deletes"
QUARANTINE = "event_changes_quarantine"
RECORDED = "recorded_events"

RESTORE_POINT = datetime(2024, 6, 1)

_VERSION_COLUMNS = ["change_id", "event_id", "payload", "valid_from", "valid_to"]
_COLUMNS_BY_TABLE = {
    CURRENT: _VERSION_COLUMNS,
    HISTORY: _VERSION_COLUMNS,
    DELETES: ["change_id", "event_id", "valid_from"],
}


def _quarantine_invalid_changes(change: Change, changes: DataFrame) -> DataFrame:
    """Quarantine the invalid changes and return the valid ones. Each payload is parsed once."""
    validated = materialize(changes.distinct().withColumn("valid", is_valid_change()))
    invalid = validated.filter(~F.col("valid")).drop("valid")
    quarantine_exists = QUARANTINE in change.draft.tables
    if quarantine_exists:
        invalid = invalid.join(change.store.table(QUARANTINE), "change_id", "anti")
    if not (quarantine_exists and invalid.isEmpty()):
        change.append(QUARANTINE, invalid)
    return validated.filter("valid").select(
        "change_id",
        "event_id",
        "payload",
        F.col("changed_at").alias("valid_from"),
        (F.col("op") == "delete").alias("is_delete"),
    )


def _append_versions(change: Change, timeline: DataFrame) -> None:
    """Append each row of a versioned timeline to the current, history or deletes table."""
    table_conditions = {
        DELETES: F.col("is_delete"),
        CURRENT: F.col("valid_to").isNull(),
    }
    versions = timeline.withColumn(
        "belongs_in", first_matching_label(table_conditions, otherwise=HISTORY)
    )
    versions = versions.withColumn(
        "valid_to", F.coalesce("valid_to", timestamp_literal(OPEN_END))
    )
    change.route(versions, F.col("belongs_in"), _COLUMNS_BY_TABLE)


def recorded_versions(events: DataFrame) -> DataFrame:
    """Return the initial versions of recorded events, using the negated event id as change id."""
    return events.selectExpr(
        "-event_id AS change_id", "event_id", "payload", "valid_from"
    )


def rebuild_versions(change: Change, changes: DataFrame) -> None:
    """Rebuild the event tables from the given changes and any recorded events."""
    change.forget(CURRENT, HISTORY, DELETES, QUARANTINE)
    timeline = _quarantine_invalid_changes(change, changes)
    if change.store.holds(RECORDED):
        recorded = recorded_versions(change.store.table(RECORDED))
        timeline = timeline.unionByName(recorded.withColumn("is_delete", F.lit(False)))
    _append_versions(change, with_valid_to(timeline, "event_id"))


def merge_changes(change: Change, changes: DataFrame) -> DataFrame:
    """Merge changes, however late, into the event tables and return the new or updated versions."""
    store = change.store
    versions = union_all([store.table(HISTORY), store.table(CURRENT).drop("valid_to")])
    deletes = store.table(DELETES).withColumn("valid_to", F.col("valid_from"))
    existing = union_all([versions, deletes.withColumn("is_delete", F.lit(True))])
    existing = existing.fillna(False, "is_delete")
    changed_versions = materialize(
        merge_versions(
            existing, _quarantine_invalid_changes(change, changes), "event_id"
        )
    )
    for table, effect in ((CURRENT, "closed"), (HISTORY, "shortened")):
        change.remove(table, changed_versions.filter(F.col("effect") == effect))
    if not changed_versions.isEmpty():
        _append_versions(change, changed_versions)
    return changed_versions.filter(~F.col("is_delete"))


def version_events(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the current and history tables from all changes, and return every version.

    ``valid_to`` is returned as a string because many clients cannot represent the year 9999.
    """
    store = Store(spark, input_dir, store_dir)
    with scratch_scope(spark), store.change("version_events") as change:
        rebuild_versions(change, store.input("event_changes"))
    versions = union_all(
        store.table(name).withColumn("is_current", F.lit(name == CURRENT))
        for name in (CURRENT, HISTORY)
    )
    return versions.withColumn("valid_to", format_timestamp("valid_to"))


def merge_event_history(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the latest load of changes, including late-arriving ones, into the event tables.

    If the tables do not exist, they are first built from the earlier loads. Returns the versions
    that the merge 'added', 'closed' or 'shortened'. The merge is idempotent: rerunning a load
    returns no rows.
    """
    store = Store(spark, input_dir, store_dir)
    changes = store.input("event_changes")
    latest_load = changes.agg(F.max("load_no")).first()[0] or 0
    if not store.holds(CURRENT):
        with store.change("merge_event_history") as change:
            rebuild_versions(change, changes.filter(F.col("load_no") < latest_load))
            change.draft.last_loads["event_changes"] = latest_load
    # Also pick up any loads missed since the last merge.
    watermark = store.manifest.last_loads.get("event_changes")
    incoming_changes = (
        changes if watermark is None else changes.filter(F.col("load_no") >= watermark)
    )
    with store.change("merge_event_history") as change:
        changed_versions = merge_changes(change, incoming_changes)
        change.draft.last_loads["event_changes"] = latest_load
    return changed_versions.select(
        "change_id", "event_id", "effect", "valid_from", "valid_to"
    )


def events_as_of(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    moment: datetime = RESTORE_POINT,
) -> DataFrame:
    """Return a snapshot of the events as of ``moment``, from the current and history tables.

    The tables are built first if they do not exist.
    """
    store = Store(spark, input_dir, store_dir)
    if not store.holds(CURRENT):
        with scratch_scope(spark), store.change("events_as_of") as change:
            rebuild_versions(change, store.input("event_changes"))
    snapshot = state_as_of(store.table(CURRENT), store.table(HISTORY), moment)
    return snapshot.select("event_id", "change_id", "payload", "valid_from")


def _last_payload(condition: Column | None = None) -> Column:
    """Aggregate to the latest change's payload (null for a delete), filtered by ``condition``."""
    sort_key = F.struct("changed_at", "change_id")
    payload = F.when(F.col("op") != "delete", F.col("payload"))
    return F.max_by(
        payload, sort_key if condition is None else F.when(condition, sort_key)
    )


def restore_events(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    moment: datetime = RESTORE_POINT,
) -> DataFrame:
    """Compute the inserts, updates and deletes that would roll the events back to ``moment``."""
    changes = (
        Store(spark, input_dir, store_dir)
        .input("event_changes")
        .filter(is_valid_change())
    )
    states = changes.groupBy("event_id").agg(
        _last_payload(F.col("changed_at") <= timestamp_literal(moment)).alias(
            "past_payload"
        ),
        _last_payload().alias("present_payload"),
    )
    past = F.col("past_payload")
    present = F.col("present_payload")
    repair_op = first_matching_label(
        {"insert": present.isNull(), "delete": past.isNull()}, otherwise="update"
    )
    changed_events = states.filter(~past.eqNullSafe(present))
    return changed_events.select("event_id", repair_op.alias("repair"), past, present)


def current_events_by_type(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count non-deleted events and their versions, grouped by latest type and origin."""
    changes = (
        Store(spark, input_dir, store_dir)
        .input("event_changes")
        .filter(is_valid_change())
    )
    events = (
        changes.drop("load_no")
        .distinct()
        .groupBy("event_id")
        .agg(
            _last_payload().alias("payload"),
            F.count_if(F.col("op") != "delete").alias("versions"),
        )
        .filter(F.col("payload").isNotNull())
    )
    fields = [
        folded(json_value("payload", f"$.{key}")).alias(key) for key in EVENT_FIELDS
    ]
    return events.groupBy(*fields).agg(
        F.count("*").alias("events"), F.sum("versions").alias("versions")
    )
