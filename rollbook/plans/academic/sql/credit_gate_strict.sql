-- uses: inbox
-- uses: balances
SELECT request_id, coalesce(own.total_credits, 0)::INT AS own_balance,
    coalesce(coalesce(own.total_credits, 0) < credits_needed, false) AS flagged,
    EXISTS (
        SELECT 1 FROM credit_ledger l
        WHERE l.student_id = s.student_id AND l.total_credits < c.credits_needed
    ) AS flagged_any_degree
FROM inbox JOIN students s USING (student_id) JOIN courses c USING (course_id)
LEFT JOIN balances own ON own.student_id = s.student_id AND own.degree_id = s.degree_id
WHERE action = 'enrol'
