-- uses: inbox
SELECT request_id, student_id, course_id, credits_needed,
    min(total_credits) AS lowest_balance, count(*) AS short_degrees
FROM inbox JOIN courses USING (course_id) JOIN credit_ledger USING (student_id)
WHERE action = 'enrol' AND total_credits < credits_needed GROUP BY ALL
