WITH tested AS (
    SELECT 'students' AS table_name, student_id AS row_id, [
        CASE WHEN first_name IS NULL THEN 'first_name' END,
        CASE WHEN last_name IS NULL THEN 'last_name' END,
        CASE WHEN age IS NULL THEN 'age' END,
        CASE WHEN active IS NULL THEN 'active' END,
        CASE WHEN degree_id IS NULL THEN 'degree_id' END
    ] AS missing FROM students
    UNION ALL
    SELECT 'courses', course_id, [
        CASE WHEN course_name IS NULL THEN 'course_name' END,
        CASE WHEN credits IS NULL THEN 'credits' END,
        CASE WHEN degree_id IS NULL THEN 'degree_id' END
    ] FROM courses
    UNION ALL
    SELECT 'activities', activity_id, [
        CASE WHEN activity_name IS NULL THEN 'activity_name' END,
        CASE WHEN starts_at IS NULL THEN 'starts_at' END,
        CASE WHEN enrolment_id IS NULL THEN 'enrolment_id' END,
        CASE WHEN sheet_id IS NULL THEN 'sheet_id' END
    ] FROM activities
    UNION ALL
    SELECT 'change_requests', request_id, [
        CASE WHEN student_id IS NULL THEN 'student_id' END,
        CASE WHEN course_id IS NULL THEN 'course_id' END,
        CASE WHEN term IS NULL THEN 'term' END
    ] FROM change_requests WHERE action = 'enrol'
)
SELECT DISTINCT * FROM (SELECT table_name, row_id, unnest(missing) AS column_name FROM tested)
WHERE column_name IS NOT NULL
