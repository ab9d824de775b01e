-- Each step judges one more load, and carries along the verdicts of the loads before it.
-- uses: judged_enrolments
WITH RECURSIVE once AS (
    SELECT *, dense_rank() OVER (ORDER BY load_no) AS nth FROM judged_enrolments
),
verdicts (step, load_no, batch_id, bad_rows) AS (
    SELECT 0::BIGINT, NULL::INT, NULL::BIGINT, 0::BIGINT
    UNION ALL (
        WITH earlier AS (FROM verdicts WHERE step < (SELECT max(nth) FROM once)),
        won AS (
            SELECT student_id, course_id, code, true AS taken
            FROM once JOIN earlier USING (load_no, batch_id) WHERE bad_rows = 0
        ),
        forms AS (
            SELECT *, NOT bool_or(faulty) OVER (PARTITION BY batch_id) AS clean FROM (
                SELECT *, fault IS NOT NULL OR taken IS TRUE AS faulty
                FROM once LEFT JOIN won USING (student_id, course_id, code)
                WHERE nth = (SELECT max(step) + 1 FROM earlier)
            )
        ),
        tested AS (
            SELECT *, faulty OR clean AND request_id
                > min(request_id) OVER (PARTITION BY clean, student_id, course_id, code) AS bad
            FROM forms
        )
        SELECT step + 1, load_no, batch_id, bad_rows FROM earlier
        UNION ALL
        SELECT nth, load_no, batch_id, count(*) FILTER (bad) FROM tested GROUP BY ALL
    )
)
SELECT load_no, batch_id, count(*) AS requests, bad_rows, bad_rows = 0 AS accepted
FROM once JOIN verdicts USING (load_no, batch_id) WHERE step = nth GROUP BY ALL
