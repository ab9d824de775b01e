WITH texts (table_name, row_id, content) AS (
    SELECT 'students', student_id, email FROM students
    UNION ALL SELECT 'courses', course_id, course_name FROM courses
    UNION ALL SELECT 'degrees', degree_id, degree_name FROM degrees
)
SELECT table_name, row_id, min(row_id) OVER alike AS first_id, count(*) OVER alike AS copies
FROM texts WINDOW alike AS (PARTITION BY table_name, lower(rtrim(content, ' ')))
QUALIFY copies > 1
