-- uses: listings
-- uses: balances
SELECT student_id, degree_id, l.total_credits::BIGINT AS old_total, earned AS total_credits
FROM (
    SELECT student_id, degree_id, sum(credits)::BIGINT AS earned
    FROM approvals JOIN listings USING (course_id) WHERE passed AND credits IS NOT NULL GROUP BY ALL
)
LEFT JOIN balances l USING (student_id, degree_id)
WHERE l.total_credits IS DISTINCT FROM earned
