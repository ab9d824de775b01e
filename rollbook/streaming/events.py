"""Streaming change data capture (CDC) for JSON events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.numbers import zero_if_null
from rollbook.operators.joins import union_all
from rollbook.plans.events.history import (
    CURRENT,
    DELETES,
    HISTORY,
    merge_changes,
    rebuild_versions,
)
from rollbook.sources.inputs import stream_input
from rollbook.store import Store
from rollbook.streaming.feeds import run_stream

_VERSION_SCHEMA = (
    "event_id bigint, change_id bigint, payload string, valid_from timestamp_ntz"
)


def stream_event_history(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the current and history event tables, handling late and duplicate changes.

    Returns each event's current version (nulls if deleted) and its ``closed_versions`` count.
    """
    store = Store(spark, input_dir, store_dir)

    def process_batch(batch_df: DataFrame) -> None:
        with store.change("stream_event_history", even_if_idle=False) as change:
            (merge_changes if store.holds(CURRENT) else rebuild_versions)(
                change, batch_df
            )

    changes_stream = stream_input(spark, input_dir, "event_changes", max_files)
    run_stream(store, "stream_event_history", changes_stream, process_batch, every)
    current_df, history_df, deletes_df = (
        store.table_or_empty(name, _VERSION_SCHEMA)
        for name in (CURRENT, HISTORY, DELETES)
    )
    closed_or_deleted_df = union_all(
        [history_df.select("event_id", "change_id"), deletes_df.select("event_id")]
    )
    closed_counts_df = closed_or_deleted_df.groupBy("event_id").agg(
        F.count("change_id").alias("closed")
    )
    return current_df.join(closed_counts_df, "event_id", "full").select(
        "event_id",
        "change_id",
        "payload",
        "valid_from",
        zero_if_null("closed").alias("closed_versions"),
    )
