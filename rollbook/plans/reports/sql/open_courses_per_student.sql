-- uses: listings
WITH people AS (
    SELECT student_id, s.degree_id, min(total_credits) AS lowest_balance
    FROM students s LEFT JOIN credit_ledger USING (student_id) WHERE active GROUP BY ALL
),
candidates AS (
    SELECT student_id, (credits_needed > lowest_balance) IS TRUE AS blocked
    FROM people JOIN listings USING (degree_id)
    ANTI JOIN (FROM approvals WHERE passed) USING (student_id, course_id)
)
SELECT student_id, lowest_balance, count(*) FILTER (NOT blocked) AS open_courses,
    count(*) FILTER (blocked) AS blocked_courses
FROM people LEFT JOIN candidates USING (student_id) GROUP BY ALL
