WITH requested AS (
    SELECT action, student_id, course_id, lower(rtrim(term, ' ')) AS term FROM change_requests
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND term IS NOT NULL
),
stored AS (SELECT student_id, course_id, lower(rtrim(term, ' ')) AS term FROM enrolments),
withdrawn AS (SELECT student_id, course_id, term FROM requested WHERE action = 'withdraw'),
enrolled AS (SELECT student_id, course_id, term FROM requested WHERE action = 'enrol'),
fates AS (
    SELECT course_id, 'kept' AS fate
    FROM stored ANTI JOIN withdrawn USING (student_id, course_id, term)
    UNION ALL
    SELECT course_id, 'deleted' FROM stored SEMI JOIN withdrawn USING (student_id, course_id, term)
    UNION ALL
    SELECT course_id, 'inserted' FROM (FROM enrolled EXCEPT FROM stored EXCEPT FROM withdrawn)
)
SELECT course_id, count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'deleted') AS deleted, count(*) FILTER (fate <> 'deleted') AS total
FROM fates GROUP BY course_id HAVING total > 0
