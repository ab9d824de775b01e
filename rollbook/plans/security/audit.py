"""The audit trail of permission changes and failed logins.

Auditors read it with their own tools, so it is a plain append-only Parquet directory in the store.
It is partitioned by day, with a null partition for records whose timestamp cannot be parsed.
"""

import secrets
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.times import parse_timestamp
from rollbook.plans.security.log import records
from rollbook.sources import files
from rollbook.sources.scratch import materialize
from rollbook.store import Store

# The action groups that are audited.
PERMISSION_CHANGE_GROUP = "DATABASE_OBJECT_PERMISSION_CHANGE_GROUP"
FAILED_LOGIN_GROUP = "FAILED_DATABASE_AUTHENTICATION_GROUP"

_PASSTHROUGH_COLUMNS = [
    "action",
    "database_name",
    "principal",
    "grantee",
    "schema_name",
    "object_name",
]


def filter_audited_records(log_df: DataFrame) -> DataFrame:
    """Return records in the audited groups with their event time and day (null if unparseable)."""
    event_at = parse_timestamp("event_time")
    return log_df.filter(
        F.col("action_group").isin(PERMISSION_CHANGE_GROUP, FAILED_LOGIN_GROUP)
    ).select(
        "record_id",
        event_at.alias("event_at"),
        event_at.cast("date").alias("event_day"),
        *_PASSTHROUGH_COLUMNS,
        "action_group",
    )


def get_audit_trail_dir(store: Store) -> str:
    """Return the path of the store's audit trail directory."""
    return f"{store.dir}/audit_trail"


def read_audit_trail(store: Store) -> DataFrame:
    """Read all records in the audit trail."""
    schema = filter_audited_records(store.input("audit_log")).schema
    return (
        store.spark.read.schema(schema)
        .parquet(get_audit_trail_dir(store))
        .select(*schema.names)
    )


def build_day_filter(days: list[date | None]) -> Column:
    """Build a partition-pruning filter for the given days. ``None`` selects the null partition."""
    event_day = F.col("event_day")
    date_filter = event_day.isNotNull() & event_day.isin([day for day in days if day])
    return date_filter | event_day.isNull() if None in days else date_filter


def append_to_audit_trail(store: Store, audit_df: DataFrame) -> Column:
    """Append records not yet in the audit trail and return a filter for the affected partitions.

    Records are deduplicated against the existing files, so a rerun also completes an interrupted
    append. Duplicates share the same day, so only the partitions of the incoming days are scanned.
    """
    audit_df, partition_filter = audit_df.distinct(), F.lit(True)
    if files.exists(store.spark, get_audit_trail_dir(store)):
        audit_df = materialize(audit_df)
        partition_filter = build_day_filter(
            [row.event_day for row in audit_df.select("event_day").distinct().collect()]
        )
        audit_df = audit_df.join(
            read_audit_trail(store).filter(partition_filter), "record_id", "anti"
        )
    # Rebalancing writes a small partition as a single file and splits a skewed one across tasks.
    writer = (
        audit_df.hint("rebalance", "event_day")
        .write.mode("append")
        .partitionBy("event_day")
    )
    # With the default attempt id, this append would also commit files left by a killed write.
    writer = writer.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )
    writer.parquet(get_audit_trail_dir(store))
    return partition_filter


def audit_trail(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append new permission changes and failed logins to the audit trail and return all records."""
    store = Store(spark, input_dir, store_dir)
    append_to_audit_trail(store, filter_audited_records(store.input("audit_log")))
    return read_audit_trail(store).drop("action_group")


def frequent_failed_logins(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    percent: float = 1.0,
) -> DataFrame:
    """Find the principals that account for at least ``percent`` percent of all failed logins.

    Counts are exact. Map-side partial aggregation keeps a frequent principal from causing skew.
    """
    log_df = Store(spark, input_dir, store_dir).input("audit_log")
    failures = records(log_df, ["LOGIN_FAILED"], ["principal"]).select(
        "record_id", "principal"
    )
    counts = (
        failures.distinct().groupBy("principal").agg(F.count("*").alias("failures"))
    )
    total = counts.select(F.sum("failures")).scalar()
    return counts.filter(F.col("failures") * 100 >= total * percent)
