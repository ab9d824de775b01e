"""Application-facing views and the row filter on students that they all inherit.

The filter applies to published tables, views and reports, and limits which students can be edited
or deleted. It is not a security boundary: anyone with access to the store's files can read every
row, and the integrity checks bypass it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import FULL_NAME_SQL
from rollbook.operators.joins import lookup
from rollbook.store import Change, Store, catalog

LEGACY_ENROLMENTS = "registrations"

_IS_VISIBLE_SQL = "{0} = true"
_ACTIVE_ROW_SQL = (
    "(flag BOOLEAN) RETURNS TABLE (allow_row INT)"
    f" RETURN SELECT 1 WHERE {_IS_VISIBLE_SQL.format('flag')}"
)


def create_active_row_function(spark: SparkSession) -> None:
    """Register ``active_row(flag)`` in a session that has no store with the filter installed."""
    catalog.create_function(spark, "active_row", _ACTIVE_ROW_SQL)


def set_row_filter(change: Change, *, enabled: bool) -> None:
    """Enable or disable the row filter that hides inactive students, starting with this change."""
    change.draft.row_filters.pop("students", None)
    if enabled:
        change.draft.row_filters["students"] = _IS_VISIBLE_SQL.format("active")


def switch_row_filter(store: Store, namespace: str, *, enabled: bool) -> None:
    """Publish the students table to a namespace and enable or disable its row filter store-wide.

    Also publishes the enrolments table and its legacy alias. The filter predicate is exposed as the
    SQL table function ``active_row(flag)``, which returns one row for true and none otherwise.
    """
    alias_query = catalog.build_alias_query(namespace, "enrolments")
    with store.change("switch_row_filter") as change:
        change.publish(namespace, "students", "enrolments")
        change.publish_view(namespace, LEGACY_ENROLMENTS, alias_query)
        change.draft.functions["active_row"] = _ACTIVE_ROW_SQL
        set_row_filter(change, enabled=enabled)


def _build_legacy_report(spark: SparkSession, namespace: str) -> DataFrame:
    """Join enrolments to students by catalog name, without applying the row filter explicitly."""
    students = catalog.read_published_table(spark, namespace, "students")
    enrolments = catalog.read_published_table(spark, namespace, LEGACY_ENROLMENTS)
    return lookup(enrolments, students, ["student_id"], "inner")


def row_filter_policy(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    namespace: str = "campus",
    enabled: bool = True,
) -> DataFrame:
    """Install the row filter on students and compare per-course counts with it off and on.

    ``enabled`` sets the filter's final state. The report reads enrolments via their legacy alias.
    """
    store = Store(spark, input_dir, store_dir)
    grouped_by_state = {}
    for state in (not enabled, enabled):
        switch_row_filter(store, namespace, enabled=state)
        grouped_by_state[state] = _build_legacy_report(spark, namespace).groupBy(
            "course_id"
        )
    unfiltered_counts = grouped_by_state[False].agg(
        F.count("*").alias("enrolments_off")
    )
    filtered_counts = grouped_by_state[True].agg(
        F.count("*").alias("enrolments_on"),
        F.count_distinct("student_id").alias("students_on"),
    )
    return unfiltered_counts.join(filtered_counts, "course_id", "left").fillna(
        0, ["enrolments_on", "students_on"]
    )


def student_summary(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    namespace: str = "app",
    base_namespace: str = "records",
) -> DataFrame:
    """Publish the ``student_summary`` view of active students, excluding contact details.

    The base table is published in a separate namespace that the application need not access.
    """
    store = Store(spark, input_dir, store_dir)
    full_name = FULL_NAME_SQL.format("first_name", "last_name")
    with store.change("student_summary") as change:
        change.publish(base_namespace, "students")
        change.publish_view(
            namespace,
            "student_summary",
            f"SELECT student_id, {full_name} AS full_name, age, degree_id"
            f" FROM {catalog.quote_identifier(base_namespace, 'students')} WHERE active",
        )
    return catalog.read_published_table(spark, namespace, "student_summary")
