-- uses: listings
-- uses: balances
WITH passes AS (
    SELECT DISTINCT e.student_id, e.course_id
    FROM change_requests r JOIN grade_sheets USING (sheet_id) JOIN enrolments e USING (enrolment_id)
    WHERE action = 'set_grade' AND r.grade BETWEEN 61 AND 100
),
earned AS (
    SELECT student_id, degree_id, count(*) AS passed_courses, sum(credits) AS added
    FROM passes SEMI JOIN (FROM approvals WHERE NOT passed) USING (student_id, course_id)
    JOIN listings USING (course_id)
    WHERE credits IS NOT NULL GROUP BY ALL
)
SELECT student_id, degree_id, coalesce(passed_courses, 0) AS courses_added,
    (coalesce(total_credits, 0) + coalesce(added, 0))::BIGINT AS total_credits
FROM balances FULL JOIN earned USING (student_id, degree_id)
