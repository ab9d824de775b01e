"""Routine store maintenance: exporting and compacting tables, and fixing data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.terms import is_term, normalize_term
from rollbook.operators.changes import (
    find_missing_keys,
    update_where,
    with_computed_columns,
)
from rollbook.operators.joins import select_ids_as, lookup
from rollbook.plans.academic.credits import add_to_ledger
from rollbook.plans.reports.reconciliation import find_ledger_mismatches
from rollbook.schema.university import STUDENT_DEGREE_KEY
from rollbook.store import Store, catalog


def scan_table(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    table: str = "enrolments",
    namespace: str = "records",
) -> DataFrame:
    """Publish a table to the catalog and read it as a SQL user would, with the row filter applied."""
    store = Store(spark, input_dir, store_dir)
    with store.change("scan_table") as change:
        change.publish(namespace, table)
    return catalog.read_published_table(spark, namespace, table)


def write_table(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    table: str = "approvals",
    namespace: str = "records",
) -> DataFrame:
    """Rewrite a table as one directory of evenly sized files, each sorted by the first column.

    This compacts a table fragmented by many appends and removes its dependency on input files.
    """
    store = Store(spark, input_dir, store_dir)
    df = store.table(table)
    if table == "students":
        df = with_computed_columns(df, store.definition(table))
    with store.change("write_table") as change:
        change.replace(table, df.hint("rebalance").sortWithinPartitions(df.columns[0]))
        change.publish(namespace, table)
    return store.table(table)


def normalise_terms(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Trim and upper-case the well-formed terms in the enrolments table.

    Malformed terms are left unchanged for manual review. Returns the enrolments that changed.
    """
    store = Store(spark, input_dir, store_dir)
    enrolments = store.table("enrolments").withColumn("old_term", F.col("term"))
    updated = update_where(enrolments, is_term(), {"term": normalize_term()})
    with store.change("normalise_terms") as change:
        write_future = change.replace("enrolments", updated, extra=["old_term"])
    changed = write_future.result().filter(F.col("term") != F.col("old_term"))
    return changed.select("enrolment_id", "old_term", "term")


def list_courses_under_owner(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill ``course_degrees`` with a listing for each course's owning degree, if it exists.

    Credits are awarded from the listings alone, so without one a pass earns no credits in the
    course's own degree. Returns the inserted listings.
    """
    store = Store(spark, input_dir, store_dir)
    degree_ids = select_ids_as(store.table("degrees"), "degree_id")
    courses_with_degree = lookup(
        store.table("courses"), degree_ids, ["degree_id"], "semi"
    )
    missing_listings = find_missing_keys(
        courses_with_degree, store.table("course_degrees"), ["course_id", "degree_id"]
    )
    with store.change("list_courses_under_owner") as change:
        write_future = change.append("course_degrees", missing_listings)
    return write_future.result()


def repair_ledger(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile ledger balances with the credits from passed courses, inserting missing balances.

    A balance with no passed courses may hold transferred credits, so it is left unchanged.
    Corrections are recorded in ``credit_awards`` like any other credit. Returns the corrected
    balances.
    """
    store = Store(spark, input_dir, store_dir)
    mismatches = find_ledger_mismatches(store.records).filter(
        F.col("problem") != "unfounded"
    )
    corrections = mismatches.select(
        *STUDENT_DEGREE_KEY,
        F.lit(0).cast("bigint").alias("courses_added"),
        (-F.col("difference")).alias("credits_added"),
    )
    with store.change("repair_ledger") as change:
        awards = add_to_ledger(change, corrections)
    return awards.select(*STUDENT_DEGREE_KEY, "old_total", "total_credits")
