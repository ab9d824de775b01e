"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.terms import is_term, normalize_term
from rollbook.operators.joins import lookup
from rollbook.plans.academic.scores import distinct_scores
from rollbook.store import Store

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# Limits the rank error of a quantile to 0.1% of the row count.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_students_per_degree_term(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct students in each degree's courses, per term and overall ('ALL').

    The overall count merges the per-term sketches, so the enrolments are scanned only once.
    """
    store = Store(spark, input_dir, store_dir)
    enrolments = store.table("enrolments").filter(is_term())
    term_sketches = (
        lookup(
            enrolments, store.table("course_degrees").distinct(), ["course_id"], "inner"
        )
        .groupBy("degree_id", normalize_term().alias("term"))
        .agg(
            F.count("*").alias("enrolments"),
            F.hll_sketch_agg("student_id", _SKETCH_BITS).alias("students"),
        )
    )
    return (
        term_sketches.withColumn("term", F.explode(F.array("term", F.lit("ALL"))))
        .groupBy("degree_id", "term")
        .agg(
            F.sum("enrolments").alias("enrolments"),
            F.hll_sketch_estimate(F.hll_union_agg("students")).alias("students"),
        )
    )


def approx_score_quantiles(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile of activity scores for each course."""
    store = Store(spark, input_dir, store_dir)
    scores = distinct_scores(store.table("activities"), "enrolment_id")
    quantiles = F.percentile_approx(
        "score", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    course_stats = (
        lookup(scores, store.table("enrolments"), ["enrolment_id"], "inner")
        .groupBy("course_id")
        .agg(F.count("*").alias("scores"), quantiles.alias("quantiles"))
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return course_stats.select("course_id", "scores", *quantile_cols)
