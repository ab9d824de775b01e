SELECT student_id, CASE WHEN gone IS NULL THEN degree_id END AS degree_id,
    gone IS NOT NULL AS cleared
FROM students LEFT JOIN (
    SELECT degree_id AS gone FROM degrees
    INTERSECT SELECT degree_id FROM change_requests WHERE action = 'delete_degree'
) ON gone = degree_id
