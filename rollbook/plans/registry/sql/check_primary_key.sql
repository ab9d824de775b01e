WITH keys (table_name, id_1, id_2, term, incomplete) AS (
    SELECT 'enrolments', student_id, course_id, upper(rtrim(term, ' ')), false FROM enrolments
    UNION ALL
    SELECT 'change_requests', student_id, course_id, upper(rtrim(term, ' ')),
        student_id IS NULL OR course_id IS NULL OR term IS NULL
    FROM change_requests WHERE action = 'enrol'
    UNION ALL SELECT 'course_degrees', course_id, degree_id, NULL, false FROM course_degrees
    UNION ALL SELECT 'activities', activity_id, NULL, NULL, false FROM activities
)
SELECT table_name, id_1, id_2, term, count(*) AS copies,
    CASE WHEN incomplete THEN 'null' ELSE 'repeated' END AS problem
FROM keys GROUP BY table_name, id_1, id_2, term, incomplete HAVING incomplete OR copies > 1
