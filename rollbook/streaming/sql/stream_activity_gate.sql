-- Each step judges one more load, and carries along the verdicts of the loads before it.
WITH RECURSIVE once AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY load_no) AS nth FROM activities
),
verdicts (step, load_no, batch_id, rows_over) AS (
    SELECT 0::BIGINT, NULL::INT, NULL::BIGINT, 0::BIGINT
    UNION ALL (
        WITH earlier AS (FROM verdicts WHERE step < (SELECT max(nth) FROM once)),
        totals AS (
            SELECT sheet_id, sum(score) AS total FROM once JOIN earlier USING (load_no, batch_id)
            WHERE rows_over = 0 GROUP BY sheet_id
        )
        SELECT step + 1, load_no, batch_id, rows_over FROM earlier
        UNION ALL
        SELECT nth, load_no, batch_id, count(*) FILTER (coalesce(total, 0) + score > 100)
        FROM once LEFT JOIN totals USING (sheet_id)
        WHERE nth = (SELECT max(step) + 1 FROM earlier) GROUP BY ALL
    )
)
SELECT load_no, batch_id, count(*) AS activities, rows_over,
    coalesce(sum(score), 0)::DECIMAL(14, 2) AS points, rows_over = 0 AS accepted
FROM once JOIN verdicts USING (load_no, batch_id) WHERE step = nth GROUP BY ALL
