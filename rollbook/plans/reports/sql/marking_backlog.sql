-- uses: tallied
SELECT course_id, upper(rtrim(term, ' ')) AS term, count(*) AS unmarked,
    count(DISTINCT sheet_id) AS sheets,
    count(DISTINCT sheet_id) FILTER (coalesce(points, 0) < 61) AS sheets_at_stake,
    min(ends_at) AS waiting_since
FROM (
    SELECT DISTINCT activity_id, sheet_id, ends_at FROM activities
    WHERE score IS NULL AND ends_at < TIMESTAMP '2024-07-01'
)
JOIN tallied USING (sheet_id) JOIN enrolments USING (enrolment_id) GROUP BY 1, 2
