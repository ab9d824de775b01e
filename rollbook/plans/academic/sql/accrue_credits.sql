-- uses: listings
-- uses: balances
WITH decided AS (
    SELECT student_id, course_id, passed AS now_passed FROM change_requests
    WHERE action = 'set_passed' AND passed IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, course_id ORDER BY load_no DESC, request_id DESC
    ) = 1
),
earned AS (
    SELECT student_id, degree_id, count(*) AS courses_added, sum(credits) AS added
    FROM approvals JOIN decided USING (student_id, course_id) JOIN listings USING (course_id)
    WHERE now_passed AND NOT passed AND credits IS NOT NULL GROUP BY ALL
)
SELECT student_id, degree_id, courses_added, l.total_credits::BIGINT AS old_total,
    (coalesce(l.total_credits, 0) + added)::BIGINT AS total_credits
FROM earned LEFT JOIN balances l USING (student_id, degree_id)
