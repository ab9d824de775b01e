-- uses: inbox
WITH people AS (
    SELECT NULL AS request_id, student_id, first_name, last_name, email FROM students
    UNION ALL
    SELECT request_id, NULL, person.first_name, person.last_name, person.email
    FROM inbox WHERE action = 'admit'
),
folded AS (
    SELECT request_id, student_id, lower(rtrim(email, ' ')) AS email,
        lower(rtrim(last_name, ' ')) AS surname,
        lower(rtrim(first_name || ' ' || last_name, ' ')) AS full_name
    FROM people
)
SELECT request_id,
    (SELECT count(student_id) FROM folded WHERE email = a.email) AS email_matches,
    (SELECT count(student_id) FROM folded WHERE surname = a.surname) AS surname_matches,
    (SELECT count(student_id) FROM folded WHERE full_name = a.full_name) AS name_matches,
    coalesce(
        (SELECT min(student_id) FROM folded WHERE email = a.email),
        (SELECT min(student_id) FROM folded WHERE full_name = a.full_name)
    ) AS student_id
FROM folded a WHERE request_id IS NOT NULL
