-- uses: closed_ledger
SELECT student_id, degree_id, sum(credits_added)::BIGINT AS credits_added,
    sum(total_credits)::BIGINT AS total_credits
FROM closed_ledger GROUP BY ALL
