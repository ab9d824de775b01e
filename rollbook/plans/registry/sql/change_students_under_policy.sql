-- uses: inbox
WITH requests AS (
    SELECT request_id, student_id, person.*, lower(rtrim(person.email, ' ')) AS email_key,
        action = 'delete_student' AS deletes,
        CASE WHEN NOT deletes THEN named_fields END AS named,
        row_number() OVER (ORDER BY load_no, request_id) AS place
    FROM inbox WHERE action IN ('edit_student', 'delete_student')),
claims AS (
    SELECT student_id, lower(rtrim(email, ' ')) AS email_key, 0 AS place FROM students
    UNION ALL
    SELECT student_id, email_key, place FROM requests SEMI JOIN students USING (student_id)
    WHERE list_contains(named, 'email')),
judged AS (
    SELECT *, coalesce(
        list_contains(named, 'first_name') AND coalesce(length(rtrim(first_name, ' ')) > 60, true)
        OR list_contains(named, 'last_name') AND coalesce(length(rtrim(last_name, ' ')) > 60, true)
        OR list_contains(named, 'age') AND coalesce(age NOT BETWEEN 16 AND 255, true)
        OR list_contains(named, 'active') AND active IS NULL
        OR list_contains(named, 'email') AND (length(rtrim(email, ' ')) > 120 OR EXISTS (
            SELECT 1 FROM claims c WHERE c.student_id <> r.student_id AND c.place < r.place
                AND c.email_key IS NOT DISTINCT FROM r.email_key)),
        false) AS refused
    FROM requests r),
ends AS (
    SELECT student_id, min(place) AS place, arg_min(deletes, place) AS deletes FROM judged
    WHERE deletes OR NOT refused AND list_contains(named, 'active') AND NOT active
    GROUP BY student_id),
outcomes AS (
    SELECT request_id, j.student_id, CASE
        WHEN s.student_id IS NULL THEN 'missing'
        WHEN s.active IS NOT true THEN 'hidden'
        WHEN j.place > e.place THEN CASE WHEN e.deletes THEN 'missing' ELSE 'hidden' END
        WHEN refused THEN 'refused'
        WHEN j.deletes THEN 'deleted' ELSE 'updated' END AS outcome
    FROM judged j
    LEFT JOIN students s ON s.student_id = j.student_id
    LEFT JOIN ends e ON e.student_id = j.student_id)
SELECT request_id, outcome, (
    SELECT count(*) FROM enrolments e WHERE outcome = 'deleted' AND e.student_id = o.student_id
) AS enrolments_removed
FROM outcomes o
