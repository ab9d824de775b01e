WITH people AS (
    SELECT student_id, lower(rtrim(email, ' ')) AS email, rtrim(phone, ' ') AS phone FROM students
),
contacts AS (
    SELECT email, phone, count(*) AS sharers, count(*) OVER (PARTITION BY email) > 1 AS clashes,
        row_number() OVER (ORDER BY email NULLS FIRST, phone NULLS FIRST) AS contact_id
    FROM people WHERE email IS NOT NULL OR phone IS NOT NULL GROUP BY email, phone
)
SELECT student_id, contact_id, p.email, p.phone, coalesce(sharers, 0) AS shared_by,
    clashes IS TRUE AS email_clash
FROM people p LEFT JOIN contacts c
    ON c.email IS NOT DISTINCT FROM p.email AND c.phone IS NOT DISTINCT FROM p.phone
