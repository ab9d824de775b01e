WITH proposals AS (
    SELECT course_id, credits, (lower(course_name) LIKE '%data%') IS TRUE AS matched,
        CASE WHEN matched THEN (credits + ceil(credits * 0.03))::INT END AS proposed
    FROM courses
),
judged AS (
    SELECT *, CASE
        WHEN bool_or(proposed NOT BETWEEN 1 AND 10) OVER () THEN 'check_failed'
        WHEN count(*) FILTER (matched) OVER () > 10 THEN 'too_many'
        ELSE 'applied'
    END AS outcome
    FROM proposals
)
SELECT course_id, matched, proposed,
    if(matched AND outcome = 'applied', proposed, credits) AS credits, outcome
FROM judged
