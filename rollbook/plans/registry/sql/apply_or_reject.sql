WITH tested AS (
    SELECT *, active AND (age::INT + 1 BETWEEN 16 AND 255) IS NOT TRUE AS bad FROM students
),
judged AS (
    SELECT student_id, age, CASE
        WHEN active IS NOT TRUE THEN 'hidden'
        WHEN bad THEN 'violation'
        WHEN bool_or(bad) OVER (PARTITION BY degree_id) THEN 'rolled_back'
        ELSE 'updated'
    END AS status
    FROM tested
)
SELECT student_id, if(status = 'updated', age + 1, age)::SMALLINT AS age, status FROM judged
