-- uses: walks
WITH rings AS (
    SELECT course_id, list_min(seen) AS ring_id, depth::BIGINT AS ring_size
    FROM walks WHERE circles AND reached = course_id
),
caught AS (
    SELECT ring_id, count(*) AS endless_courses
    FROM walks JOIN rings ON rings.course_id = reached WHERE circles GROUP BY ring_id
)
SELECT course_id, ring_id, ring_size, endless_courses - ring_size AS locked_courses
FROM rings JOIN caught USING (ring_id)
