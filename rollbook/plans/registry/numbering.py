"""Assigning consecutive surrogate keys to entire tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import union_all
from rollbook.operators.ordering import POSITION, number_rows
from rollbook.plans.inbox import ARRIVAL_ORDER
from rollbook.schema.constraints import NotNull, Unique
from rollbook.schema.definition import Counter, Field
from rollbook.sources.scratch import scratch_scope
from rollbook.store import Change, Store
from rollbook.store.keys import draw
from rollbook.store.migration import Migration


def _append_with_sequence(
    change: Change,
    name: str,
    source_df: DataFrame,
    order_by: list[str],
    column: str,
    key_sequence: Counter,
) -> None:
    """Append the distinct source rows not yet in the table, with keys from a sequence."""
    if change.store.holds(name):
        source_df = source_df.join(
            change.store.table(name), source_df.columns[0], "anti"
        )
    allocation = draw(
        change, number_rows(source_df, order_by, distinct=True), column, key_sequence
    )
    change.append(name, allocation.rows.drop(POSITION))


def assign_identity(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write activities to ``keyed_activities`` with consecutive keys, by load and start time.

    The sequence is persisted, so later loads continue from the last key issued.
    """
    store = Store(spark, input_dir, store_dir)
    order_by = ["load_no", "starts_at", "activity_id"]
    with scratch_scope(spark), store.change("assign_identity") as change:
        activities = store.input("activities")
        _append_with_sequence(
            change,
            "keyed_activities",
            activities,
            order_by,
            "new_id",
            Counter("new_id"),
        )
    return store.table("keyed_activities").select("activity_id", "load_no", "new_id")


def assign_sequence(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    sequence: str = "enrolment_numbers",
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Backfill a unique ``seq_no`` on the enrolments, then number the enrolment requests.

    Both share one named sequence, as do all future enrolments. A request consumes a sequence value
    whether or not it is accepted; the assigned values are stored in ``request_numbers``.
    """
    store = Store(spark, input_dir, store_dir)
    key_sequence = Counter(sequence, start, step)
    change_requests = store.input("change_requests")
    requests = change_requests.filter(F.col("action") == "enrol").select(
        "request_id", "load_no"
    )
    with scratch_scope(spark), store.change("assign_sequence") as change:
        migration = Migration(change, "enrolments")
        if "seq_no" not in migration.definition.columns:
            order_by = ["student_id", "course_id", "enrolment_id"]
            migration.add_column(
                Field("seq_no", "bigint", counter=key_sequence), order_by
            )
            change.start(lambda: migration.save(NotNull("seq_no"), Unique(("seq_no",))))
        _append_with_sequence(
            change, "request_numbers", requests, ARRIVAL_ORDER, "seq_no", key_sequence
        )
    numbered_tables = {
        "enrolments": store.table("enrolments").withColumnRenamed(
            "enrolment_id", "row_id"
        ),
        "change_requests": store.table("request_numbers").withColumnRenamed(
            "request_id", "row_id"
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("table_name"), "row_id", "seq_no")
        for name, df in numbered_tables.items()
    )
