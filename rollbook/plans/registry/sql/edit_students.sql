WITH named AS (
    SELECT student_id, load_no, request_id, person, unnest(named_fields) AS field
    FROM change_requests SEMI JOIN students USING (student_id) WHERE action = 'edit_student'
),
winners AS (
    FROM named WHERE field IN ('first_name', 'last_name', 'email', 'age', 'active')
    QUALIFY row_number() OVER (
        PARTITION BY student_id, field ORDER BY load_no DESC, request_id DESC
    ) = 1
),
emails AS (
    SELECT student_id, email FROM students
    UNION ALL SELECT student_id, person.email FROM winners WHERE field = 'email'
),
judged AS (
    SELECT *, CASE field
        WHEN 'first_name' THEN (length(rtrim(person.first_name, ' ')) <= 60) IS NOT TRUE
        WHEN 'last_name' THEN (length(rtrim(person.last_name, ' ')) <= 60) IS NOT TRUE
        WHEN 'age' THEN (person.age BETWEEN 16 AND 255) IS NOT TRUE
        WHEN 'active' THEN person.active IS NULL
        ELSE (length(rtrim(person.email, ' ')) > 120) IS TRUE OR EXISTS (
            SELECT 1 FROM emails e WHERE e.student_id <> w.student_id
                AND lower(rtrim(e.email, ' '))
                    IS NOT DISTINCT FROM lower(rtrim(w.person.email, ' '))
        )
    END AS bad
    FROM winners w
),
edits AS (
    SELECT student_id, bool_or(bad) AS refused,
        CASE WHEN NOT bool_or(bad) THEN list(field) END AS applied,
        any_value(person.first_name) FILTER (field = 'first_name') AS new_first_name,
        any_value(person.last_name) FILTER (field = 'last_name') AS new_last_name,
        any_value(person.email) FILTER (field = 'email') AS new_email,
        any_value(person.age) FILTER (field = 'age') AS new_age,
        any_value(person.active) FILTER (field = 'active') AS new_active
    FROM judged GROUP BY student_id
),
merged AS (
    SELECT student_id,
        if(list_contains(applied, 'first_name'), new_first_name, first_name) AS first_name,
        if(list_contains(applied, 'last_name'), new_last_name, last_name) AS last_name,
        if(list_contains(applied, 'email'), new_email, email) AS email,
        if(list_contains(applied, 'age'), new_age, age) AS age,
        if(list_contains(applied, 'active'), new_active, active) AS active,
        CASE WHEN refused THEN 'refused' WHEN NOT refused THEN 'updated' ELSE 'untouched' END
            AS outcome
    FROM students LEFT JOIN edits USING (student_id)
)
SELECT * EXCLUDE (outcome), first_name || ' ' || last_name AS full_name, outcome FROM merged
