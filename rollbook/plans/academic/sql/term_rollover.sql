-- uses: inbox
-- uses: closed_ledger
WITH balances AS (
    SELECT request_id, batch_id, credits_needed,
        (SELECT min(total_credits) FROM credit_ledger WHERE student_id = r.student_id)::BIGINT
            AS lowest_before,
        (SELECT min(total_credits) FROM closed_ledger WHERE student_id = r.student_id)
            AS lowest_after
    FROM inbox r LEFT JOIN courses USING (course_id) WHERE action = 'enrol'
)
SELECT request_id, lowest_before, lowest_after,
    (lowest_before < credits_needed) IS TRUE AS blocked_before,
    (lowest_after < credits_needed) IS TRUE AS blocked_after,
    bool_or((lowest_after < credits_needed) IS TRUE) OVER (PARTITION BY batch_id) AS batch_blocked
FROM balances
