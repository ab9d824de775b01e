WITH gone_students AS (
    FROM students
    WHERE student_id IN (SELECT student_id FROM change_requests WHERE action = 'delete_student')
),
gone_courses AS (
    FROM courses
    WHERE course_id IN (SELECT course_id FROM change_requests WHERE action = 'delete_course')
)
SELECT 'students' AS table_name, student_id AS row_id, 'request' AS cause,
    coalesce(len(languages), 0)::INT AS languages_removed,
    coalesce(len(handles), 0)::INT AS handles_removed
FROM gone_students
UNION ALL
SELECT 'courses', course_id, 'request', 0, 0 FROM gone_courses
UNION ALL
SELECT 'enrolments', enrolment_id, CASE
    WHEN s.student_id IS NULL THEN 'course' WHEN c.course_id IS NULL THEN 'student' ELSE 'both'
END, 0, 0
FROM enrolments e
LEFT JOIN gone_students s ON s.student_id = e.student_id
LEFT JOIN gone_courses c ON c.course_id = e.course_id
WHERE s.student_id IS NOT NULL OR c.course_id IS NOT NULL
