-- uses: listings
-- uses: balances
SELECT student_id, degree_id, total_credits::BIGINT AS stored, expected,
    coalesce(total_credits, 0) - coalesce(expected, 0) AS difference, CASE
        WHEN total_credits IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unfounded'
        WHEN total_credits > expected THEN 'over' ELSE 'under'
    END AS problem
FROM balances FULL JOIN (
    SELECT student_id, degree_id, sum(credits)::BIGINT AS expected
    FROM approvals JOIN listings USING (course_id) WHERE passed GROUP BY ALL
) USING (student_id, degree_id)
WHERE total_credits IS DISTINCT FROM expected
