-- One balance per student and degree.
SELECT student_id, degree_id, sum(total_credits)::BIGINT AS total_credits
FROM credit_ledger GROUP BY ALL
