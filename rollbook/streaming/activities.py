"""Streaming ingestion of scored activities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.numbers import as_points
from rollbook.operators.joins import union_all
from rollbook.plans.academic.activities import (
    ACTIVITY_VIOLATIONS,
    REJECTED_ACTIVITIES,
    UPLOAD_KEY,
    ingest_loads,
    split_loads,
)
from rollbook.sources.inputs import stream_input
from rollbook.store import Change, Store
from rollbook.streaming.feeds import stream_complete_loads

_SCORES_SCHEMA = "load_no int, batch_id bigint, score decimal(4,2), reason string"


def stream_activity_gate(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    whole_through: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enforce the 100-point cap on each load of activities once it is complete.

    Scores are validated against the totals of uploads accepted in earlier loads; rejected uploads
    do not count. The latest load is buffered until a later one arrives, unless ``whole_through``
    marks it complete. Returns one row per upload that the store has accepted or rejected.
    """
    store = Store(spark, input_dir, store_dir)

    def process_loads(change: Change, loads_df: DataFrame) -> None:
        ingest_loads(change, split_loads(loads_df), cap_only=True)

    activities_stream = stream_input(spark, input_dir, "activities")
    stream_complete_loads(
        store,
        "stream_activity_gate",
        activities_stream,
        process_loads,
        every,
        whole_through,
    )
    results_df = union_all(
        store.table_or_empty(name, _SCORES_SCHEMA).withColumn("kept_in", F.lit(name))
        for name in ("activities", REJECTED_ACTIVITIES, ACTIVITY_VIOLATIONS)
    )
    source_table = F.col("kept_in")
    return results_df.groupBy(*UPLOAD_KEY).agg(
        F.count_if(source_table != ACTIVITY_VIOLATIONS).alias("activities"),
        F.count_if(F.col("reason") == "cap").alias("rows_over"),
        as_points(F.sum("score")).alias("points"),
        F.bool_and(source_table == "activities").alias("accepted"),
    )
