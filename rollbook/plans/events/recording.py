"""Record new events with store-generated keys and timestamps."""

import hashlib
import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label
from rollbook.functions.payloads import is_json
from rollbook.functions.times import (
    OPEN_END,
    timestamp_literal,
    format_timestamp,
    resolve_utc_time,
)
from rollbook.operators.joins import union_all
from rollbook.operators.ordering import number_rows
from rollbook.plans.events.history import (
    CURRENT,
    RECORDED,
    rebuild_versions,
    recorded_versions,
)
from rollbook.schema.definition import Counter
from rollbook.schema.university import YEAR_END
from rollbook.sources.inputs import create_dataframe
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.store import Store
from rollbook.store.keys import draw

QUARANTINE_TABLE = "recorded_events_quarantine"

_SOURCE_TABLE = "event_changes"
_SUBMISSION_KEY = ["submission", "change_id"]


def _get_new_payloads(
    store: Store, payloads: Sequence[str | None] | None, submission: str | None
) -> DataFrame:
    """Return the deduplicated payload rows that have not already been recorded or quarantined."""
    if payloads is None:
        df = store.input(_SOURCE_TABLE).filter(F.col("op") == "insert")
        df = df.select("load_no", "change_id", "payload").distinct()
        submission = _SOURCE_TABLE
    else:
        indexed_payloads = [
            (0, change_id, payload) for change_id, payload in enumerate(payloads, 1)
        ]
        df = create_dataframe(
            store.spark,
            indexed_payloads,
            "load_no int, change_id bigint, payload string",
        )
        submission = (
            submission
            or hashlib.sha256(json.dumps(list(payloads)).encode()).hexdigest()
        )
    df = df.withColumn("submission", F.lit(submission))
    for table in filter(store.holds, (RECORDED, QUARANTINE_TABLE)):
        df = df.join(store.table(table), _SUBMISSION_KEY, "anti")
    return df


def record_events(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime | None = None,
    payloads: Sequence[str | None] | None = None,
    submission: str | None = None,
) -> DataFrame:
    """Insert payloads as new events with generated keys and a UTC timestamp.

    Payloads come from the change feed's inserts, or from ``payloads``, whose 1-based positions are
    used as change ids. Resubmitting the same list is treated as a rerun unless ``submission`` gives
    it a new name. Keys continue from the largest one seen in the feed or issued by the store.

    Null or malformed payloads are rejected with reason 'null' or 'json' and written to
    ``recorded_events_quarantine``. Returns one row per new payload.
    """
    store = Store(spark, input_dir, store_dir)
    reason = first_matching_label(
        {"null": F.col("payload").isNull(), "json": ~is_json("payload")}
    )
    with scratch_scope(spark), store.change("record_events") as change:
        if not store.holds(CURRENT):
            rebuild_versions(change, store.input(_SOURCE_TABLE))
        validated = materialize(
            _get_new_payloads(store, payloads, submission).withColumn("reason", reason)
        )
        quarantine_write = change.append(
            QUARANTINE_TABLE, validated.dropna(subset="reason")
        )

        key_sequence = Counter("event_id")
        next_values = change.draft.next_values
        min_next_id = (
            store.input(_SOURCE_TABLE).agg(F.max("event_id")).first()[0] or 0
        ) + 1
        next_values[key_sequence.name] = max(
            min_next_id, next_values.get(key_sequence.name, min_next_id)
        )
        accepted = number_rows(
            validated.filter(F.col("reason").isNull()), ["load_no", "change_id"]
        )
        events = draw(change, accepted, "event_id", key_sequence).rows.select(
            *_SUBMISSION_KEY,
            "event_id",
            "payload",
            timestamp_literal(resolve_utc_time(now)).alias("valid_from"),
        )
        recorded_write = change.append(RECORDED, events)
        open_end = timestamp_literal(OPEN_END)
        change.append(
            CURRENT, recorded_versions(events).withColumn("valid_to", open_end)
        )
    new_versions = recorded_write.result().withColumn(
        "valid_to", format_timestamp(open_end)
    )
    return union_all([new_versions, quarantine_write.result()]).select(
        "change_id", "payload", "reason", "event_id", "valid_from", "valid_to"
    )


def record_events_at_year_end(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run ``record_events`` with the end of the academic year as the timestamp."""
    return record_events(spark, input_dir, store_dir, now=YEAR_END)
