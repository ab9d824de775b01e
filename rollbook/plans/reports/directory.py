"""Student search, listings and course rosters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.numbers import zero_if_null
from rollbook.functions.terms import normalize_term
from rollbook.functions.text import folded, full_name
from rollbook.operators.joins import lookup
from rollbook.operators.ordering import rank_in_group
from rollbook.plans.inbox import get_distinct_requests
from rollbook.store import Store

ROSTERS_TABLE = "course_rosters"
ROSTER_PARTITIONS_TABLE = "roster_shelves"
ROSTER_KEY = ["course_id", "term"]


def student_degree_listing(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every student with their degree name, including students without a degree."""
    store = Store(spark, input_dir, store_dir)
    students = store.visible("students")
    student_names = students.select(
        "student_id", "first_name", "last_name", "degree_id"
    )
    return lookup(student_names, store.table("degrees"), ["degree_id"])


def find_students(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each applicant against existing students by e-mail, surname and full name.

    Students are aggregated per join key first, so a common surname causes no join fan-out.
    ``student_id`` is the lowest id matching by e-mail, falling back to a match by full name.
    """
    store = Store(spark, input_dir, store_dir)
    students = store.visible("students")
    applicants = get_distinct_requests(store.input("change_requests"), "admit").select(
        "request_id", "person.*"
    )
    match_keys = {
        "email": folded("email"),
        "surname": folded("last_name"),
        "name": folded(full_name()),
    }
    for match_type, key in match_keys.items():
        matches = students.groupBy(key.alias("key")).agg(
            F.count("*").alias(f"{match_type}_matches"),
            F.min("student_id").alias(f"{match_type}_holder"),
        )
        applicants = lookup(applicants.withColumn("key", key), matches, ["key"])
    return applicants.select(
        "request_id",
        *[
            zero_if_null(f"{match_type}_matches").alias(f"{match_type}_matches")
            for match_type in match_keys
        ],
        F.coalesce("email_holder", "name_holder").alias("student_id"),
    )


def course_rosters(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the roster of active students for each course and term, numbered in name order.

    Rosters are range-partitioned into sorted partitions of similar size. ``roster_shelves`` stores
    each partition's key range, which ``fetch_roster`` uses for partition pruning.
    """
    store = Store(spark, input_dir, store_dir)
    students = store.visible("students").filter("active")
    students = students.select(
        "student_id",
        full_name().alias("full_name"),
        folded("last_name").alias("last_key"),
        folded("first_name").alias("first_key"),
    )
    enrolments = store.table("enrolments").select(
        "course_id", normalize_term().alias("term"), "student_id"
    )
    enrolments = lookup(enrolments.distinct(), students, ["student_id"], "inner")
    sort_cols = ["last_key", "first_key", "student_id"]
    rosters = (
        rank_in_group(enrolments, ROSTER_KEY, sort_cols, "seat", "class_size")
        .select(*ROSTER_KEY, "student_id", "full_name", "seat", "class_size")
        .repartitionByRange(*ROSTER_KEY, "seat")
        .withColumn("shelf", F.spark_partition_id())
        .sortWithinPartitions("shelf", *ROSTER_KEY, "seat")
    )
    with store.change("course_rosters") as change:
        written = change.replace(
            ROSTERS_TABLE, rosters, partition_by=["shelf"]
        ).result()
        key_bounds = [
            F.min(F.struct(*ROSTER_KEY)).alias("first"),
            F.max(F.struct(*ROSTER_KEY)).alias("last"),
        ]
        change.replace(
            ROSTER_PARTITIONS_TABLE, written.groupBy("shelf").agg(*key_bounds)
        )
    return store.table(ROSTERS_TABLE).drop("shelf")


def fetch_roster(store: Store, course_id: int, term: str) -> DataFrame:
    """Read the roster for a course and term, scanning only the partitions that contain it."""
    course_lit = F.lit(course_id).cast("bigint")
    term_lit = normalize_term(F.lit(term))
    target_key = F.struct(course_lit.alias("course_id"), term_lit.alias("term"))
    partitions = store.table(ROSTER_PARTITIONS_TABLE).filter(
        target_key.between(F.col("first"), F.col("last"))
    )
    partition_filter = F.col("shelf").isin([row.shelf for row in partitions.collect()])
    roster_filter = (F.col("course_id") == course_lit) & (F.col("term") == term_lit)
    return (
        store.table(ROSTERS_TABLE)
        .filter(partition_filter & roster_filter)
        .drop("shelf")
        .orderBy("seat")
    )
