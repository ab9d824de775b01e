-- uses: inbox
WITH people AS (
    SELECT request_id, person.first_name, person.last_name, person.email, person.age,
        person.degree_name, lower(rtrim(person.degree_name, ' ')) AS degree_key,
        lower(rtrim(person.email, ' ')) AS email_key,
        CASE WHEN list_contains(named_fields, 'active') THEN person.active ELSE true END AS active
    FROM inbox WHERE action = 'admit'
),
tested AS (
    SELECT *, CASE
        WHEN first_name IS NULL OR last_name IS NULL OR age IS NULL OR active IS NULL
            OR degree_name IS NULL THEN 'null'
        WHEN length(rtrim(first_name, ' ')) > 60 OR length(rtrim(last_name, ' ')) > 60
            OR length(rtrim(email, ' ')) > 120 OR length(rtrim(degree_name, ' ')) > 80 THEN 'length'
        WHEN age NOT BETWEEN 16 AND 255 THEN 'age'
    END AS fault
    FROM people
),
judged AS (
    SELECT *, coalesce(fault, CASE
        WHEN request_id > min(request_id) OVER (PARTITION BY email_key, fault) OR EXISTS (
            SELECT 1 FROM students s
            WHERE lower(rtrim(s.email, ' ')) IS NOT DISTINCT FROM t.email_key
        ) THEN 'email'
    END) AS reason
    FROM tested t
),
known AS (
    SELECT lower(rtrim(degree_name, ' ')) AS degree_key, min(degree_id) AS degree_id
    FROM degrees GROUP BY ALL
),
created AS (
    SELECT degree_key, (SELECT coalesce(max(degree_id), 0) FROM degrees)
        + row_number() OVER (ORDER BY min(request_id)) AS degree_id
    FROM judged ANTI JOIN known USING (degree_key) WHERE reason IS NULL GROUP BY degree_key
),
admitted AS (
    SELECT request_id, degree_id, (SELECT coalesce(max(student_id), 0) FROM students)
        + row_number() OVER (ORDER BY request_id) AS student_id
    FROM judged JOIN (FROM known UNION ALL FROM created) USING (degree_key) WHERE reason IS NULL
)
SELECT request_id, reason, student_id, degree_id,
    first_name || ' ' || last_name AS full_name, active
FROM judged LEFT JOIN admitted USING (request_id)
