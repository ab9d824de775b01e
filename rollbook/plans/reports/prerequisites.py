"""Reports on course prerequisites, which are stored in the schema but not enforced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.operators.chains import find_cycles, follow_links, walk_until
from rollbook.operators.joins import flag_parent_exists, lookup
from rollbook.plans.inbox import get_distinct_requests
from rollbook.plans.reports.reconciliation import deduplicate_approvals
from rollbook.schema.university import STUDENT_COURSE_KEY
from rollbook.store import Store


def _build_prerequisite_graph(courses: DataFrame) -> DataFrame:
    """Return one node per course, weighted by credits, linked to its prerequisite if that exists."""
    return flag_parent_exists(courses, courses, "required_course_id", "stored").select(
        F.col("course_id").alias("node"),
        F.when(F.col("stored"), F.col("required_course_id")).alias("next"),
        F.col("credits").alias("weight"),
    )


def unmet_prerequisites(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the enrolments whose student has not passed the course's direct prerequisite."""
    store = Store(spark, input_dir, store_dir)
    prerequisites = store.table("courses").filter(
        F.col("required_course_id") != F.col("course_id")
    )
    prerequisites = prerequisites.select("course_id", "required_course_id")
    approvals = deduplicate_approvals(store.table("approvals"))
    approvals = approvals.withColumnRenamed("course_id", "required_course_id")
    enrolments = lookup(
        store.table("enrolments"), prerequisites, ["course_id"], "inner"
    )
    enrolments = lookup(enrolments, approvals, ["student_id", "required_course_id"])
    status = F.when(F.col("passed").isNull(), "never_taken").otherwise("pending")
    return enrolments.filter(~is_true("passed")).select(
        "enrolment_id",
        *STUDENT_COURSE_KEY,
        "required_course_id",
        status.alias("status")
    )


def prerequisite_chains(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Traverse each course's prerequisite chain to its root, returning depth and total credits."""
    chains = follow_links(
        _build_prerequisite_graph(Store(spark, input_dir, store_dir).records("courses"))
    )
    return chains.select(
        F.col("node").alias("course_id"),
        F.col("last").alias("first_course_id"),
        F.col("depth").cast("int"),
        F.col("total").alias("chain_credits"),
        "endless",
    )


def prerequisite_cycles(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find cycles in the prerequisite graph and count the other courses each cycle blocks."""
    blocked_nodes = find_cycles(
        _build_prerequisite_graph(Store(spark, input_dir, store_dir).records("courses"))
    )
    in_cycle = F.col("on_ring")
    cycle_stats = blocked_nodes.groupBy("ring").agg(
        F.count_if(in_cycle).alias("ring_size"),
        F.count_if(~in_cycle).alias("locked_courses"),
    )
    cycle_nodes = lookup(
        blocked_nodes.filter(in_cycle), cycle_stats, ["ring"], "inner"
    ).drop("on_ring")
    return cycle_nodes.withColumnsRenamed({"node": "course_id", "ring": "ring_id"})


def courses_still_required(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the number of unmet prerequisites and the first to take for each enrolment request.

    Traversal stops at a course the student has passed. ``endless`` is true if it reaches a cycle
    in which the student has passed no course.
    """
    store = Store(spark, input_dir, store_dir)
    column_mapping = {"student_id": "walker", "course_id": "node"}
    join_keys = list(column_mapping.values())
    requests = get_distinct_requests(
        store.input("change_requests"), "enrol"
    ).withColumnsRenamed(column_mapping)
    passed_courses = (
        store.table("approvals").filter("passed").withColumnsRenamed(column_mapping)
    )
    paths = walk_until(
        _build_prerequisite_graph(store.records("courses")),
        starts=requests.select(*join_keys).dropna().distinct(),
        stops=passed_courses.select(*join_keys).distinct(),
    )
    return lookup(requests, paths, join_keys, "inner").select(
        "request_id",
        F.col("depth").cast("int").alias("courses_left"),
        F.col("total").alias("credits_left"),
        F.when(F.col("depth") > 0, F.col("last")).alias("take_first"),
        "endless",
    )
