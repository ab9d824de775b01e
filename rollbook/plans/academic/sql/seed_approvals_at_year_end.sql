SELECT student_id, course_id,
    (SELECT coalesce(max(approval_id), 0) FROM approvals)
        + row_number() OVER (ORDER BY student_id, course_id) AS approval_id,
    false AS passed, TIMESTAMP '2024-07-01' AS created_at
FROM (
    SELECT student_id, course_id FROM enrolments EXCEPT SELECT student_id, course_id FROM approvals
)
