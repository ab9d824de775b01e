WITH listed AS (SELECT DISTINCT * FROM course_degrees),
children (table_name, column_name, missing_id, parent) AS (
    SELECT 'students', 'degree_id', degree_id, 'degrees' FROM students
    UNION ALL SELECT 'courses', 'degree_id', degree_id, 'degrees' FROM courses
    UNION ALL SELECT 'course_degrees', 'degree_id', degree_id, 'degrees' FROM listed
    UNION ALL SELECT 'credit_ledger', 'degree_id', degree_id, 'degrees' FROM credit_ledger
    UNION ALL SELECT 'enrolments', 'student_id', student_id, 'students' FROM enrolments
    UNION ALL SELECT 'approvals', 'student_id', student_id, 'students' FROM approvals
    UNION ALL SELECT 'credit_ledger', 'student_id', student_id, 'students' FROM credit_ledger
    UNION ALL SELECT 'course_degrees', 'course_id', course_id, 'courses' FROM listed
    UNION ALL SELECT 'enrolments', 'course_id', course_id, 'courses' FROM enrolments
    UNION ALL SELECT 'approvals', 'course_id', course_id, 'courses' FROM approvals
    UNION ALL SELECT 'courses', 'required_course_id', required_course_id, 'courses' FROM courses
    UNION ALL SELECT 'grade_sheets', 'enrolment_id', enrolment_id, 'enrolments' FROM grade_sheets
    UNION ALL
    SELECT 'activities', 'enrolment_id', enrolment_id, 'enrolments'
    FROM (SELECT DISTINCT * FROM activities)
),
parents (parent, missing_id) AS (
    SELECT 'degrees', degree_id FROM degrees
    UNION ALL SELECT 'students', student_id FROM students
    UNION ALL SELECT 'courses', course_id FROM courses
    UNION ALL SELECT 'enrolments', enrolment_id FROM enrolments
)
SELECT table_name, column_name, missing_id, count(*) AS orphans
FROM children ANTI JOIN parents USING (parent, missing_id)
WHERE missing_id IS NOT NULL GROUP BY ALL
