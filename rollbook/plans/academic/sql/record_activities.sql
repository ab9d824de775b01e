WITH once AS (SELECT DISTINCT *, load_no = max(load_no) OVER () AS incoming FROM activities),
stored AS (SELECT sheet_id, sum(score) AS total FROM once WHERE NOT incoming GROUP BY ALL),
judged AS (
    SELECT activity_id, batch_id, coalesce(total, 0)::DECIMAL(14, 2) AS stored_sum, CASE
        WHEN coalesce(total, 0) + score > 100 THEN 'cap'
        WHEN activity_name IS NULL OR starts_at IS NULL OR enrolment_id IS NULL
            OR sheet_id IS NULL THEN 'null'
        WHEN length(rtrim(activity_name, ' ')) > 50
            OR length(rtrim(description, ' ')) > 150 THEN 'length'
        WHEN ends_at < starts_at THEN 'dates'
        WHEN enrolment_id NOT IN (SELECT enrolment_id FROM enrolments) THEN 'enrolment'
    END AS reason
    FROM once LEFT JOIN stored USING (sheet_id) WHERE incoming
)
SELECT *, count(reason) OVER (PARTITION BY batch_id) = 0 AS accepted FROM judged
