"""Deduplication of enrolments by student, course and term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.checks import with_duplicate_stats
from rollbook.operators.joins import lookup, union_all
from rollbook.plans.academic.course_counts import adjust_course_counts
from rollbook.schema.constraints import Unique
from rollbook.schema.university import BASE_SCHEMA, ENROLMENT_KEY
from rollbook.sources.scratch import materialize
from rollbook.store import Store
from rollbook.store.keys import init_sequences
from rollbook.store.migration import Migration

_DEPENDENT_TABLES = ("grade_sheets", "activities")


def merge_double_enrolments(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate enrolments, keeping the lowest id per group, and add the unique constraint.

    The duplicates' grade sheets and activities are reassigned to the retained enrolment but are
    otherwise unchanged, so no score is lost. Returns one row per deleted enrolment and per
    reassigned row.
    """
    store = Store(spark, input_dir, store_dir)
    with_stats = with_duplicate_stats(
        store.table("enrolments"), ENROLMENT_KEY, "enrolment_id"
    )
    duplicates = materialize(
        with_stats.filter(F.col("enrolment_id") > F.col("first_id"))
    )
    id_mapping = duplicates.select("enrolment_id", "first_id")
    dependents = {
        name: lookup(store.table(name), id_mapping, ["enrolment_id"])
        for name in _DEPENDENT_TABLES
    }
    unique_key = Unique(tuple(ENROLMENT_KEY))
    with store.change("merge_double_enrolments") as change:
        if duplicates.isEmpty():
            change.define(store.definition("enrolments").with_constraints(unique_key))
        else:
            init_sequences(change, "enrolments")
            for name, df in dependents.items():
                remapped = df.withColumn(
                    "enrolment_id", F.coalesce("first_id", "enrolment_id")
                )
                change.replace(name, remapped.drop("first_id"))
            adjust_course_counts(change, deleted=duplicates)
            migration = Migration(change, "enrolments")
            migration.rows = migration.rows.join(id_mapping, "enrolment_id", "anti")
            migration.save(unique_key)
    return union_all(
        df.dropna(subset="first_id").select(
            F.lit(name).alias("table_name"),
            F.col(BASE_SCHEMA[name].id).alias("row_id"),
            F.col("enrolment_id").alias("old_enrolment_id"),
            F.col("first_id").alias("kept_enrolment_id"),
        )
        for name, df in ({"enrolments": duplicates} | dependents).items()
    ).distinct()
