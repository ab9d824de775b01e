"""Streaming ingestion of the security audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.security.audit import (
    FAILED_LOGIN_GROUP,
    PERMISSION_CHANGE_GROUP,
    append_to_audit_trail,
    filter_audited_records,
    read_audit_trail,
)
from rollbook.sources.inputs import stream_input
from rollbook.store import Store
from rollbook.streaming.feeds import run_stream

TOTALS_TABLE = "audit_totals"

_TOTALS_SCHEMA = "database_name string, event_day date, permission_changes bigint, failed_logins bigint"


def stream_audit_trail(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append audited records to daily partitions as they arrive, and return totals per database.

    Totals for the days affected by a micro-batch are recomputed from their partitions, so they are
    correct even if the job failed between the append and the aggregation.
    """
    store = Store(spark, input_dir, store_dir)
    action_group = F.col("action_group")

    def process_batch(batch_df: DataFrame) -> None:
        is_affected = append_to_audit_trail(store, batch_df)
        recomputed_df = (
            read_audit_trail(store)
            .filter(is_affected)
            .groupBy("database_name", "event_day")
            .agg(
                F.count_if(action_group == PERMISSION_CHANGE_GROUP).alias(
                    "permission_changes"
                ),
                F.count_if(action_group == FAILED_LOGIN_GROUP).alias("failed_logins"),
            )
        )
        unchanged_df = store.table_or_empty(TOTALS_TABLE, _TOTALS_SCHEMA).filter(
            ~is_affected
        )
        with store.change("stream_audit_trail") as change:
            change.replace(TOTALS_TABLE, unchanged_df.unionByName(recomputed_df))

    log_stream = stream_input(spark, input_dir, "audit_log", max_files)
    run_stream(
        store,
        "stream_audit_trail",
        filter_audited_records(log_stream),
        process_batch,
        every,
    )
    return store.table_or_empty(TOTALS_TABLE, _TOTALS_SCHEMA)
