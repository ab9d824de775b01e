WITH judged AS (
    SELECT *, CASE
        WHEN required_course_id = course_id THEN 'self'
        WHEN required_course_id NOT IN (SELECT course_id FROM courses) THEN 'course'
        WHEN credits_needed NOT BETWEEN 0 AND 255 THEN 'range' END AS reason
    FROM courses),
edited AS (
    SELECT course_id, reason, degree_id,
        CASE WHEN reason IS NULL THEN required_course_id END AS required_course_id,
        CASE WHEN reason IS NULL THEN credits_needed ELSE 0 END AS credits_needed,
        (SELECT count(DISTINCT l.degree_id) FROM course_degrees l JOIN degrees USING (degree_id)
            WHERE l.course_id = j.course_id AND l.degree_id IS DISTINCT FROM j.degree_id
        ) AS listings_added
    FROM judged j)
SELECT course_id, reason, required_course_id, credits_needed, listings_added,
    listings_added + (SELECT count(*) FROM degrees d WHERE d.degree_id = e.degree_id) AS listings,
    (SELECT count(DISTINCT request_id) FROM change_requests r JOIN credit_ledger USING (student_id)
        WHERE action = 'enrol' AND r.course_id = e.course_id AND total_credits < e.credits_needed
    ) AS blocked_requests
FROM edited e
