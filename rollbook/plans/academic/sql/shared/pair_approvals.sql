-- One approval per student and course.
SELECT student_id, course_id, min(approval_id) AS approval_id, bool_or(passed) AS passed,
    min(passed_at) AS passed_at
FROM approvals GROUP BY ALL
