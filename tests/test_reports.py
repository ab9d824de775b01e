"""Tests for views, materialized rosters, approximate aggregates and predictions."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.plans.reports import estimates, views
from rollbook.plans.reports.directory import course_rosters, fetch_roster
from rollbook.plans.reports.predictions import (
    fit_probability,
    predict_course_pass,
    predict_student_dropout,
)
from tests.support.tables import JobHarness, run_sql, student, values


def test_views_and_joins_inherit_row_filter(spark, school):
    school.deliver(students=[student(3, active=False)], enrolments=[(3, 3, 1, "24S1")])
    school.run(views.row_filter_policy, namespace="filtered")
    spark.sql(
        "CREATE VIEW filtered.takers AS"
        " SELECT student_id FROM filtered.students JOIN filtered.registrations USING (student_id)"
    )
    assert values(spark.table("filtered.takers")) == [(1,), (2,)]
    assert school.store.table("students").count() == 3

    views.switch_row_filter(school.store, "filtered", enabled=False)
    assert values(spark.table("filtered.takers")) == [(1,), (2,), (3,)]


def test_row_filter_predicate_is_table_valued_function(spark):
    views.create_active_row_function(spark)
    flags_sql = "VALUES (true), (false), (NULL) AS flags (flag)"
    assert values(
        spark.sql(f"SELECT * FROM {flags_sql}, LATERAL active_row(flag)")
    ) == [(True, 1)]


def test_student_summary_is_registered_in_catalog(spark, school):
    school.run(views.student_summary, namespace="portal")
    assert values(spark.table("portal.student_summary"))[0] == (1, "Ana Lago1", 20, 1)


def test_fetch_roster_skips_unrelated_files(school, spread_out):
    school.deliver(enrolments=[(n, 1, n // 2, f"2{n % 2}S1") for n in range(3, 200)])
    school.run(course_rosters)
    roster_df = fetch_roster(school.store, 1, "24s1")
    assert values(roster_df, "seat", "student_id") == [(1, 1), (2, 2)]

    files = list(Path(school.store_dir, "tables", "course_rosters").rglob("*.parquet"))
    unrelated_files = [
        file for file in files if 1 not in pq.read_table(file)["course_id"].to_pylist()
    ]
    assert len(unrelated_files) == len(files) - 1 >= 3
    for file in unrelated_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    assert fetch_roster(school.store, 1, "24s1").count() == 2
    assert fetch_roster(school.store, 999, "24S1").isEmpty()


def test_fit_probability_warns_when_not_converged(spark, caplog):
    training_df = spark.range(200).selectExpr(
        "id AS x", "id % 7 AS y", "id + id % 7 > 99 AS label"
    )
    fit_probability(training_df, ["x", "y"], "label")
    assert not caplog.text
    fit_probability(training_df, ["x", "y"], "label", max_iterations=1)
    assert "has not converged in 1 iterations" in caplog.text


@pytest.mark.parametrize("tables", ["messy_dir", "large_sample_dir"])
def test_approx_distinct_student_counts_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    _, exact = run_sql(
        input_dir,
        """SELECT degree_id, coalesce(code, 'ALL'), count(*), count(DISTINCT student_id)
        FROM (SELECT *, upper(rtrim(term, ' ')) AS code FROM enrolments)
        JOIN (SELECT DISTINCT * FROM course_degrees) USING (course_id)
        WHERE regexp_full_match(code, '[12][0-9]S[12]') GROUP BY degree_id, ROLLUP (code)""",
    )
    estimated = values(estimates.approx_students_per_degree_term(spark, input_dir))
    for estimated_row, exact_row in zip(estimated, sorted(exact), strict=True):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3] == pytest.approx(exact_row[3], rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["messy_dir", "large_sample_dir"])
def test_approx_quantiles_are_observed_scores_within_rank_tolerance(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    _, exact = run_sql(
        input_dir,
        """SELECT course_id, list(score ORDER BY score)
        FROM (SELECT DISTINCT * FROM activities) JOIN enrolments USING (enrolment_id)
        WHERE score IS NOT NULL GROUP BY course_id ORDER BY course_id""",
    )
    estimated = values(estimates.approx_score_quantiles(spark, input_dir))
    for (course_id, n, *quantiles), (expected_id, scores) in zip(
        estimated, exact, strict=True
    ):
        assert (course_id, n) == (expected_id, len(scores))
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            ranks = range(
                bisect_left(scores, value) + 1, bisect_right(scores, value) + 1
            )
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.01 * n + 1


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    u_statistic = (
        scores.astype(float).rank()[labels].sum()
        - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_pass_prediction_beats_base_rate_on_held_out_term(spark, large_sample_dir):
    predictions_pdf = predict_course_pass(spark, large_sample_dir).toPandas()
    passed = predictions_pdf.passed
    assert ((predictions_pdf.probability - passed) ** 2).mean() < 0.8 * passed.var()
    baseline_auc = area_under_curve(passed, predictions_pdf.early_points)
    assert area_under_curve(passed, predictions_pdf.probability) >= baseline_auc - 0.005


def test_pass_prediction_does_not_leak_later_scores_of_held_out_sheets(
    spark, messy, messy_dir, tmp_path
):
    _, held_out = run_sql(
        messy_dir,
        """SELECT sheet_id, sum(score) FILTER (place <= 3), sum(trunc(score)) >= 61,
            list(activity_id) FILTER (place > 3)
        FROM (
            SELECT activity_id, sheet_id, score, row_number() OVER (
                PARTITION BY sheet_id ORDER BY starts_at NULLS LAST, activity_id
            ) AS place
            FROM (SELECT DISTINCT * FROM activities WHERE score IS NOT NULL)
        )
        JOIN grade_sheets USING (sheet_id) JOIN enrolments USING (enrolment_id)
        WHERE upper(rtrim(term, ' ')) = '24S1' GROUP BY sheet_id HAVING count(*) > 3 ORDER BY 1""",
    )
    later_activity_ids = {activity_id for *_, ids in held_out for activity_id in ids}
    masked_activities = [
        row | {"score": Decimal(0)} if row["activity_id"] in later_activity_ids else row
        for row in messy["activities"]
    ]
    harness = JobHarness(spark, tmp_path)
    harness.deliver(**messy | {"activities": masked_activities})

    original = values(predict_course_pass(spark, messy_dir))
    assert [row[:3] for row in original] == [row[:3] for row in held_out] != []
    masked_probabilities = [row[3] for row in values(harness.run(predict_course_pass))]
    assert masked_probabilities == pytest.approx([row[3] for row in original])


def test_dropout_risk_is_calibrated_and_auc_is_comparable_to_baseline(
    spark, large_sample_dir
):
    predictions_pdf = predict_student_dropout(spark, large_sample_dir).toPandas()
    inactive = predictions_pdf.inactive
    assert predictions_pdf.risk.mean() == pytest.approx(inactive.mean(), abs=0.005)
    baseline_auc = area_under_curve(inactive, -predictions_pdf.first_term_mean)
    assert area_under_curve(inactive, predictions_pdf.risk) >= baseline_auc - 0.01


def test_dropout_risk_does_not_leak_own_label(spark, messy, messy_dir, tmp_path):
    _, examples = run_sql(
        messy_dir,
        """SELECT student_id, avg(grade), NOT active FROM (
            SELECT *, upper(rtrim(term, ' ')) AS code FROM enrolments
            WHERE regexp_full_match(code, '[12][0-9]S[12]')
            QUALIFY code = min(code) OVER (PARTITION BY student_id)
        )
        JOIN grade_sheets USING (enrolment_id) JOIN students USING (student_id)
        WHERE code < '23S2' AND grade BETWEEN 0 AND 100 AND active IS NOT NULL
        GROUP BY ALL ORDER BY 1""",
    )
    flipped_student_id, _, inactive = examples[0]
    students = [
        row | {"active": inactive} if row["student_id"] == flipped_student_id else row
        for row in messy["students"]
    ]
    harness = JobHarness(spark, tmp_path)
    harness.deliver(**messy | {"students": students})

    original = values(predict_student_dropout(spark, messy_dir))
    assert [row[:3] for row in original] == examples
    assert values(harness.run(predict_student_dropout))[0][3] == pytest.approx(
        original[0][3]
    )


@pytest.mark.parametrize(
    "job",
    [
        predict_course_pass,
        predict_student_dropout,
        estimates.approx_score_quantiles,
        estimates.approx_students_per_degree_term,
    ],
)
def test_empty_input_produces_empty_result(campus, job):
    assert campus.run(job).isEmpty()
