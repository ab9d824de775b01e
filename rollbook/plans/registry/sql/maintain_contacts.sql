WITH people AS (
    SELECT student_id,
        CASE WHEN length(rtrim(email, ' ')) <= 120 THEN lower(rtrim(email, ' ')) END AS email,
        CASE WHEN length(rtrim(phone, ' ')) <= 20 THEN rtrim(phone, ' ') END AS phone,
        EXISTS (SELECT 1 FROM change_requests r
            WHERE action = 'delete_student' AND r.student_id = s.student_id) AS leaves
    FROM students s),
started AS (
    SELECT row_number() OVER (ORDER BY min(student_id)) AS contact_id, email,
        first(phone ORDER BY student_id) AS phone,
        CASE WHEN bool_and(leaves) THEN 'deleted' WHEN bool_or(leaves) THEN 'restricted'
            ELSE 'kept' END AS status
    FROM people WHERE email IS NOT NULL GROUP BY email),
relinks AS (
    SELECT student_id, CASE WHEN length(rtrim(person.email, ' ')) <= 120
        THEN lower(rtrim(person.email, ' ')) END AS email
    FROM change_requests WHERE action = 'edit_student' AND list_contains(named_fields, 'email')
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY load_no DESC, request_id DESC) = 1),
used AS (
    SELECT CASE WHEN r.student_id IS NULL THEN p.email ELSE r.email END AS email,
        min(p.student_id) AS first_student, count(*) AS students
    FROM people p LEFT JOIN relinks r ON r.student_id = p.student_id WHERE NOT leaves GROUP BY 1)
SELECT contact_id, s.email, phone, status, coalesce(students, 0) AS students
FROM started s LEFT JOIN used u ON u.email = s.email AND status <> 'deleted'
UNION ALL
SELECT (SELECT count(*) FROM started) + row_number() OVER (ORDER BY first_student),
    email, NULL, 'added', students
FROM used
WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM started WHERE status <> 'deleted')
