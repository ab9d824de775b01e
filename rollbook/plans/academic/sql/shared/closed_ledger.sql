-- The ledger's rows after a close. Of several rows for one pair, the first takes the credits.
-- uses: closed_approvals
-- uses: listings
SELECT student_id, degree_id, coalesce(added, 0)::BIGINT AS credits_added,
    (coalesce(total_credits, 0) + coalesce(added, 0))::BIGINT AS total_credits
FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id, degree_id ORDER BY ledger_id) AS nth
    FROM credit_ledger
)
FULL JOIN (
    SELECT student_id, degree_id, 1 AS nth, sum(credits) AS added
    FROM closed_approvals JOIN listings USING (course_id)
    WHERE flipped AND credits IS NOT NULL GROUP BY ALL
) USING (student_id, degree_id, nth)
