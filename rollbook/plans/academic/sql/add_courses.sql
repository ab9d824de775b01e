-- uses: inbox
WITH tested AS (
    SELECT request_id, lower(rtrim(course_name, ' ')) AS name_key, CASE
        WHEN course_name IS NULL OR credits IS NULL OR degree_id IS NULL THEN 'null'
        WHEN length(rtrim(course_name, ' ')) > 100 THEN 'length'
        WHEN credits NOT BETWEEN 1 AND 10 THEN 'credits'
        WHEN degree_id NOT IN (SELECT degree_id FROM degrees) THEN 'degree'
    END AS fault
    FROM inbox WHERE action = 'add_course'
),
judged AS (
    SELECT request_id, coalesce(fault, CASE
        WHEN request_id > min(request_id) OVER (PARTITION BY name_key, fault)
            OR name_key IN (SELECT lower(rtrim(course_name, ' ')) FROM courses) THEN 'name'
    END) AS reason
    FROM tested
),
added AS (
    SELECT request_id, row_number() OVER (ORDER BY request_id) AS n, 0::SMALLINT AS credits_needed
    FROM judged WHERE reason IS NULL
)
SELECT request_id, reason,
    n + (SELECT coalesce(max(course_id), 0) FROM courses) AS course_id,
    n + (SELECT coalesce(max(course_code), 999) FROM courses) AS course_code, credits_needed
FROM judged LEFT JOIN added USING (request_id)
