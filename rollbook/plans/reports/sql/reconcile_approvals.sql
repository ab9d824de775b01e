-- uses: pair_approvals
SELECT student_id, course_id, approval_id, best_grade, CASE
    WHEN best_grade >= 61 AND approval_id IS NULL THEN 'no_approval'
    WHEN best_grade >= 61 AND NOT passed THEN 'still_pending'
    WHEN passed AND coalesce(best_grade, 0) < 61 THEN 'unsupported_pass'
END AS problem
FROM pair_approvals FULL JOIN (
    SELECT student_id, course_id, max(grade) AS best_grade
    FROM grade_sheets JOIN enrolments USING (enrolment_id)
    WHERE grade BETWEEN 0 AND 100 GROUP BY ALL
) USING (student_id, course_id)
WHERE problem IS NOT NULL
