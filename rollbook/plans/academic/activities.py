"""Ingest scored activities, enforcing the cap of 100 points per grade sheet.

Each incoming score is checked individually against the sheet's stored total. Two scores of 60 that
arrive together therefore both pass; ``activity_cap_gate_strict`` detects such uploads.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label
from rollbook.functions.numbers import POINTS_TYPE, as_points
from rollbook.functions.times import resolve_run_time, timestamp_literal
from rollbook.operators.changes import delete_where
from rollbook.operators.checks import reject_where
from rollbook.operators.guards import accept_whole_batches
from rollbook.operators.joins import flag_parent_exists, lookup, semi_join, union_all
from rollbook.operators.sizing import repartition_for_dedup
from rollbook.plans.academic.scores import distinct_scores, compute_sheet_points
from rollbook.schema.constraints import Check, MaxLength, NotNull
from rollbook.schema.university import FULL_SCHEMA, MAX_GRADE
from rollbook.sources.inputs import create_dataframe, list_load_numbers, read_load
from rollbook.sources.scratch import materialize
from rollbook.store import Change, Store

ACTIVITIES = FULL_SCHEMA["activities"]
REJECTED_ACTIVITIES = "refused_activities"
ACTIVITY_VIOLATIONS = "activity_offences"
PURGED_ACTIVITIES = "purged_activities"
SHEET_TOTALS = "sheet_totals"
UPLOAD_KEY = ["load_no", "batch_id"]

_BROADCAST_ROWS = 200_000


class IngestResult(NamedTuple):
    """Validation results per new activity, and the ``written`` rows, with ``reasons`` if rejected."""

    verdicts: DataFrame
    written: DataFrame


def _materialize_invalid_keys(invalid_keys: DataFrame) -> DataFrame:
    """Materialize the small set of invalid keys, with a join hint to avoid sorting activities."""
    invalid_keys = materialize(invalid_keys)
    return invalid_keys.hint(
        "broadcast" if invalid_keys.count() <= _BROADCAST_ROWS else "shuffle_hash"
    )


def _find_unknown_enrolments(store: Store, incoming: DataFrame) -> DataFrame:
    """Return the enrolment ids referenced by incoming activities but missing from ``enrolments``."""
    referenced_ids = incoming.select("enrolment_id").dropna().distinct()
    return _materialize_invalid_keys(
        referenced_ids.join(store.table("enrolments"), "enrolment_id", "anti")
    )


def judge_activities(
    incoming: DataFrame, totals: DataFrame, unknown_enrolments: DataFrame | None = None
) -> DataFrame:
    """Check each activity against the cap and return its ``stored_sum`` and rejection ``reason``.

    If ``unknown_enrolments`` is given, table constraints are checked too. String lengths are
    checked before the joins, so that only ids and numbers are shuffled.
    """
    constraint_checks = {
        "null": ACTIVITIES.breaks(NotNull),
        "length": ACTIVITIES.breaks(MaxLength),
        "dates": ACTIVITIES.breaks(Check),
    }
    rows = incoming.withColumn(
        "reason",
        first_matching_label({} if unknown_enrolments is None else constraint_checks),
    )
    if unknown_enrolments is not None:
        rows = flag_parent_exists(
            rows, unknown_enrolments, "enrolment_id", "unknown_enrolment"
        )
        rows = reject_where(rows, "enrolment", F.col("unknown_enrolment"))
    stored_sum = as_points("stored_sum")
    reason = F.when(stored_sum + F.col("score") > MAX_GRADE, "cap").otherwise(
        F.col("reason")
    )
    return lookup(rows, totals, ["sheet_id"]).select(
        "activity_id",
        *UPLOAD_KEY,
        stored_sum.alias("stored_sum"),
        reason.alias("reason"),
    )


def _load_sheet_totals(store: Store, incoming: DataFrame) -> DataFrame:
    """Return ``stored_sum`` per sheet, limited to the incoming sheets if totals are persisted."""
    if store.holds(SHEET_TOTALS):
        return materialize(semi_join(store.table(SHEET_TOTALS), incoming, ["sheet_id"]))
    if not store.holds("activities"):
        return create_dataframe(
            store.spark, [], f"sheet_id bigint, stored_sum {POINTS_TYPE}"
        )
    totals = compute_sheet_points(store.table("activities"))
    return materialize(
        totals.select("sheet_id", F.col("exact_points").alias("stored_sum"))
    )


def _add_scores(totals: DataFrame, activities: DataFrame) -> DataFrame:
    scores = activities.select("sheet_id", F.col("score").alias("stored_sum")).dropna()
    new_sum = as_points(F.sum("stored_sum")).alias("stored_sum")
    return totals.unionByName(scores).groupBy("sheet_id").agg(new_sum)


def _filter_unprocessed(store: Store, load_no: int, rows: DataFrame) -> DataFrame:
    """Return the rows of a load that have not already been stored, rejected or purged."""
    processed_tables = [
        store.table(name)
        for name in ("activities", REJECTED_ACTIVITIES, PURGED_ACTIVITIES)
        if store.holds(name)
    ]
    if not processed_tables:
        return rows
    processed_ids = (
        union_all(processed_tables)
        .filter(F.col("load_no") == load_no)
        .select("activity_id")
    )
    # Most loads are entirely new, so a narrow scan here avoids shuffling their wide rows.
    if processed_ids.isEmpty():
        return rows
    return materialize(rows.join(processed_ids.distinct(), "activity_id", "anti"))


def ingest_loads(
    change: Change, loads: Mapping[int, DataFrame], *, cap_only: bool
) -> IngestResult:
    """Store or reject each upload in the given loads, which must already be deduplicated.

    Each load is validated against the sheet totals after the preceding loads. Enrolments are looked
    up once for all loads. A rejected upload is written to ``refused_activities`` with its
    ``reasons``, and its invalid rows to ``activity_offences``.
    """
    store = change.store
    incoming = union_all(loads.values())
    unknown_enrolments = None if cap_only else _find_unknown_enrolments(store, incoming)
    has_stored_totals = store.holds(SHEET_TOTALS)
    initial_totals = totals = _load_sheet_totals(store, incoming)
    validation_results, written = [], []
    for load_no in sorted(loads):
        rows = _filter_unprocessed(store, load_no, loads[load_no])
        validated = judge_activities(rows, totals, unknown_enrolments)
        violations = change.append(
            ACTIVITY_VIOLATIONS, validated.filter(F.col("reason").isNotNull())
        ).result()
        validation_results.append(
            accept_whole_batches(validated, violations, UPLOAD_KEY)
        )

        reasons = F.sort_array(F.collect_set("reason")).alias("reasons")
        rows = lookup(
            rows,
            _materialize_invalid_keys(violations.groupBy(*UPLOAD_KEY).agg(reasons)),
            UPLOAD_KEY,
        )
        is_accepted = F.col("reasons").isNull()
        rows = change.sort_out(
            rows, is_accepted, "activities", REJECTED_ACTIVITIES, ["reasons"]
        ).result()
        written.append(rows)
        totals = _add_scores(totals, rows.filter(is_accepted))
        totals = (
            materialize(totals)
            if has_stored_totals
            else change.replace(SHEET_TOTALS, totals).result()
        )
        last_loads = change.draft.last_loads
        last_loads["activities"] = max(load_no, last_loads.get("activities", load_no))
    if has_stored_totals:
        change.upsert(SHEET_TOTALS, materialize(totals.subtract(initial_totals)))
    return IngestResult(union_all(validation_results), union_all(written))


def split_loads(rows: DataFrame) -> dict[int, DataFrame]:
    """Deduplicate rows and stage them partitioned by load, so each load can be read separately."""
    staged = materialize(
        repartition_for_dedup(rows).distinct(), partition_by=["load_no"]
    )
    return {
        load_no: staged.filter(F.col("load_no") == load_no)
        for load_no in list_load_numbers(staged)
    }


def record_activities(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest the latest load of activities, accepting or rejecting each upload atomically.

    Rejection reasons are 'cap' (over the cap), 'null' (missing required value), 'length' (string
    too long), 'dates' (out of order) and 'enrolment' (unknown enrolment). If a load has no start
    column, the start time defaults to ``now``.

    If the store has no activities yet, the feed's earlier loads are treated as already stored.
    Later runs process all new loads in order. Returns one row per new activity; rejected uploads
    are written to ``refused_activities``.
    """
    store = Store(spark, input_dir, store_dir)
    now = resolve_run_time(now)
    load_numbers = list_load_numbers(store.input("activities")) or [0]
    start_load_no = min(
        store.manifest.last_loads.get("activities", load_numbers[-1]), load_numbers[-1]
    )
    if not store.holds("activities"):
        with store.change("record_activities") as change:
            change.keep_as(
                "activities", "activities", where=f"load_no < {start_load_no}"
            )
            change.draft.last_loads["activities"] = start_load_no

    def read_deduplicated_load(load_no: int) -> DataFrame:
        return materialize(
            read_load(spark, input_dir, "activities", load_no, now).distinct()
        )

    loads = {
        load_no: read_deduplicated_load(load_no)
        for load_no in load_numbers
        if load_no >= start_load_no
    }
    with store.change("record_activities") as change:
        return ingest_loads(change, loads, cap_only=False).verdicts.drop("load_no")


def _upload_sums(activities: DataFrame) -> DataFrame:
    """Return ``batch_sum``, ``top_score`` and earlier loads' ``stored_sum`` per upload and sheet.

    Most sheets stay within the cap even when all their positive scores are summed, duplicates
    included. One cheap aggregation identifies them, so they are excluded from later shuffles.
    """
    positive_scores = activities.filter(F.col("score") > 0)
    upper_bounds = positive_scores.groupBy("sheet_id").agg(
        F.sum("score").alias("ceiling")
    )
    candidate_sheets = materialize(
        upper_bounds.filter(F.col("ceiling") > MAX_GRADE).select("sheet_id")
    )
    activities = lookup(activities, candidate_sheets, ["sheet_id"], "semi")
    scores = distinct_scores(activities, "sheet_id", *UPLOAD_KEY)
    uploads = scores.groupBy(*UPLOAD_KEY, "sheet_id").agg(
        as_points(F.sum("score")).alias("batch_sum"), F.max("score").alias("top_score")
    )
    # Pre-aggregating per load keeps window partitions small, even for the largest sheet.
    window = Window.partitionBy("sheet_id").orderBy("load_no")
    preceding_sum = F.sum("load_sum").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    stored_sums = (
        scores.groupBy("sheet_id", "load_no")
        .agg(F.sum("score").alias("load_sum"))
        .select("sheet_id", "load_no", as_points(preceding_sum).alias("stored_sum"))
    )
    return lookup(uploads, stored_sums, ["sheet_id", "load_no"])


def activity_cap_gate(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find uploads in which a single score takes a sheet over the cap, and by how much."""
    uploads = _upload_sums(Store(spark, input_dir, store_dir).table("activities"))
    excess = as_points(F.col("stored_sum") + F.col("top_score") - MAX_GRADE)
    return uploads.filter(excess > 0).select(
        *UPLOAD_KEY, "sheet_id", "stored_sum", "top_score", excess.alias("excess")
    )


def activity_cap_gate_strict(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find uploads whose combined scores take a sheet over the cap."""
    uploads = _upload_sums(Store(spark, input_dir, store_dir).table("activities"))
    passes_row_check = F.col("stored_sum") + F.col("top_score") <= MAX_GRADE
    return uploads.filter(F.col("stored_sum") + F.col("batch_sum") > MAX_GRADE).select(
        *UPLOAD_KEY,
        "sheet_id",
        "stored_sum",
        "batch_sum",
        passes_row_check.alias("missed_by_row_rule"),
    )


def purge_ended_activities(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Delete the activities that ended before the cutoff, and return those that remain.

    Activities with no end time are kept regardless of age. Deleted ids are recorded in
    ``purged_activities`` so that they are not re-ingested from the feed.
    """
    store = Store(spark, input_dir, store_dir)
    activities = store.table("activities")
    is_expired = F.col("ends_at") < timestamp_literal(cutoff)
    with store.change("purge_ended_activities") as change:
        change.replace("activities", delete_where(activities, is_expired).distinct())
        change.forget(SHEET_TOTALS)
        purged = (
            activities.filter(is_expired).select("activity_id", "load_no").distinct()
        )
        change.report(
            rows_deleted=change.append(PURGED_ACTIVITIES, purged).result().count()
        )
    return store.table("activities").select(
        "activity_id", "sheet_id", "score", "starts_at", "ends_at"
    )
