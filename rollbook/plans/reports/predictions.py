"""Pass and dropout predictions using Spark ML logistic regression, trained without sampling."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.numbers import as_points, truncate_points
from rollbook.functions.terms import is_term, normalize_term
from rollbook.operators.joins import lookup
from rollbook.plans.academic.scores import distinct_scores
from rollbook.schema.university import MAX_GRADE, PASS_MARK
from rollbook.sources.scratch import materialize
from rollbook.store import Store

log = logging.getLogger(__name__)

NUM_EARLY_SCORES = 3
MAX_ITERATIONS = 100


def fit_probability(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    max_iterations: int = MAX_ITERATIONS,
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    Falls back to the Laplace-smoothed positive rate unless the training data has both classes.
    A model that has not converged after ``max_iterations`` is still used, and a warning is logged.
    """
    num_examples, num_positives = training_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    features = [F.col(name).cast("double") for name in feature_cols]
    vectors = training_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=max_iterations).fit(
        vectors
    )
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "the model of %s has not converged in %d iterations",
            label_col,
            max_iterations,
        )
    weights = model.coefficients.toArray().tolist()
    weighted_features = [
        feature * weight for feature, weight in zip(features, weights, strict=True)
    ]
    return 1 / (1 + F.exp(-sum(weighted_features, F.lit(model.intercept))))


def build_sheet_examples(activities: DataFrame) -> DataFrame:
    """Build early-score features and a pass label for sheets with over ``NUM_EARLY_SCORES`` scores."""
    scores = distinct_scores(activities, "sheet_id", "starts_at")
    labels = (
        scores.groupBy("sheet_id")
        .agg(
            F.count("*").alias("scores"),
            (F.sum(truncate_points()) >= PASS_MARK).alias("passed"),
        )
        .filter(F.col("scores") > NUM_EARLY_SCORES)
    )
    # Spark applies the window group limit before the shuffle, so a huge sheet causes no skew.
    sheet_window = Window.partitionBy("sheet_id").orderBy(
        F.asc_nulls_last("starts_at"), "activity_id"
    )
    early_features = (
        scores.withColumn("place", F.row_number().over(sheet_window))
        .filter(F.col("place") <= NUM_EARLY_SCORES)
        .groupBy("sheet_id")
        .agg(
            as_points(F.sum("score")).alias("early_points"),
            F.min("score").alias("early_low"),
            F.max("score").alias("early_high"),
        )
    )
    return early_features.join(labels.drop("scores"), "sheet_id")


def predict_course_pass(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    term: str = "24S1",
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the pass probability of each sheet in a term from its first three scores.

    The given term is held out from training. The ``passed`` label is returned for evaluation.
    """
    store = Store(spark, input_dir, store_dir)
    enrolments = store.table("enrolments").select(
        "enrolment_id",
        (normalize_term() == normalize_term(F.lit(term))).alias("held_out"),
    )
    sheets = store.table("grade_sheets").select("sheet_id", "enrolment_id")
    sheets = lookup(sheets, enrolments, ["enrolment_id"], "inner").drop("enrolment_id")
    examples = materialize(
        build_sheet_examples(store.table("activities")).join(sheets, "sheet_id")
    )
    feature_cols = ["early_points", "early_low", "early_high"]
    training_df = examples.filter(~F.col("held_out"))
    probability = fit_probability(training_df, feature_cols, "passed", max_iterations)
    return examples.filter("held_out").select(
        "sheet_id", "early_points", "passed", probability.alias("probability")
    )


def _get_first_term_grades(store: Store, cutoff_term: str) -> DataFrame:
    """Return each student's mean grade and failure rate in a first term before ``cutoff_term``."""
    enrolments = (
        store.table("enrolments").filter(is_term()).withColumn("term", normalize_term())
    )
    enrolments = enrolments.filter(F.col("term") < normalize_term(F.lit(cutoff_term)))
    first_terms = enrolments.groupBy("student_id").agg(F.min("term").alias("term"))
    first_term_enrolments = lookup(
        enrolments, first_terms, ["student_id", "term"], "semi"
    )
    graded_sheets = store.table("grade_sheets").filter(
        F.col("grade").between(0, MAX_GRADE)
    )
    return (
        lookup(graded_sheets, first_term_enrolments, ["enrolment_id"], "inner")
        .groupBy("student_id")
        .agg(
            F.avg("grade").alias("first_term_mean"),
            F.avg((F.col("grade") < PASS_MARK).cast("int")).alias("failed_share"),
        )
    )


def predict_student_dropout(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    first_open_term: str = "23S2",
    folds: int = 3,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each student's ``risk`` of becoming inactive from their first-term grades.

    Predictions are out-of-fold to avoid label leakage: students are assigned to folds by a hash of
    their id, and each fold is scored by a model trained on the other folds.
    """
    store = Store(spark, input_dir, store_dir)
    students = store.visible("students").filter(F.col("active").isNotNull())
    students = students.select("student_id", (~F.col("active")).alias("inactive"))
    examples = materialize(
        _get_first_term_grades(store, first_open_term).join(students, "student_id")
    )
    fold = F.pmod(F.hash("student_id"), F.lit(folds))
    feature_cols = ["first_term_mean", "failed_share"]
    fold_risks = [
        fit_probability(
            examples.filter(fold != n), feature_cols, "inactive", max_iterations
        )
        for n in range(folds)
    ]
    risk = F.get(F.array(*fold_risks), fold)
    return examples.select(
        "student_id", "first_term_mean", "inactive", risk.alias("risk")
    )
