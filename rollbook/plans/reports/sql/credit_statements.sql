-- uses: listings
-- uses: pair_approvals
SELECT student_id, degree_id, degree_name, course_id, course_name, passed_at, credits,
    sum(credits) OVER (
        PARTITION BY student_id, degree_id ORDER BY passed_at NULLS FIRST, course_id
    )::BIGINT AS balance
FROM pair_approvals JOIN listings USING (course_id) JOIN degrees USING (degree_id)
JOIN (SELECT course_id, course_name FROM courses) USING (course_id)
WHERE passed AND credits IS NOT NULL
