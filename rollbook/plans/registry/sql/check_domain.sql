WITH texts (table_name, row_id, column_name, content, highest) AS (
    SELECT 'degrees', degree_id, 'degree_name', degree_name, 80 FROM degrees
    UNION ALL SELECT 'students', student_id, 'first_name', first_name, 60 FROM students
    UNION ALL SELECT 'students', student_id, 'last_name', last_name, 60 FROM students
    UNION ALL SELECT 'students', student_id, 'email', email, 120 FROM students
    UNION ALL SELECT 'students', student_id, 'phone', phone, 20 FROM students
    UNION ALL SELECT 'courses', course_id, 'course_name', course_name, 100 FROM courses
    UNION ALL SELECT 'enrolments', enrolment_id, 'term', term, 6 FROM enrolments
    UNION ALL SELECT 'activities', activity_id, 'activity_name', activity_name, 50 FROM activities
    UNION ALL SELECT 'activities', activity_id, 'description', description, 150 FROM activities
),
measured AS (
    SELECT table_name, row_id, column_name, length(rtrim(content, ' ')) AS found, highest FROM texts
    UNION ALL SELECT 'students', student_id, 'age', age, 255 FROM students
    UNION ALL SELECT 'courses', course_id, 'credits', credits, 255 FROM courses
    UNION ALL SELECT 'courses', course_id, 'credits_needed', credits_needed, 255 FROM courses
    UNION ALL SELECT 'grade_sheets', sheet_id, 'grade', grade, 255 FROM grade_sheets
)
SELECT DISTINCT * EXCLUDE (highest) FROM measured WHERE found NOT BETWEEN 0 AND highest
