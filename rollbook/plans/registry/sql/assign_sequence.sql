SELECT 'enrolments' AS table_name, enrolment_id AS row_id,
    row_number() OVER (ORDER BY student_id, course_id, enrolment_id) AS seq_no
FROM enrolments
UNION ALL
SELECT 'change_requests', request_id,
    (SELECT count(*) FROM enrolments) + row_number() OVER (ORDER BY load_no, request_id)
FROM (SELECT DISTINCT * FROM change_requests WHERE action = 'enrol')
