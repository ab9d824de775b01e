WITH counted (rule, rows_checked, violations) AS (
    SELECT 'student_degree', count(*), count(*) FILTER (degree_id IS NULL) FROM students
    UNION ALL
    SELECT 'course_degree', count(*), count(*) FILTER (degree_name IS NULL)
    FROM courses LEFT JOIN degrees USING (degree_id)
    UNION ALL
    SELECT 'prerequisite_differs', count(*), count(*) FILTER (required_course_id = course_id)
    FROM courses
    UNION ALL
    SELECT 'listing_key', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY course_id, degree_id) AS n FROM course_degrees)
    UNION ALL
    SELECT 'enrolment_id', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY enrolment_id) AS n FROM enrolments)
    UNION ALL
    SELECT 'approval_pair', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY course_id, student_id) AS n FROM approvals)
    UNION ALL
    SELECT 'ledger_pair', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY student_id, degree_id) AS n FROM credit_ledger)
    UNION ALL
    SELECT 'grade_range', count(*), count(*) FILTER (grade NOT BETWEEN 0 AND 100) FROM grade_sheets
    UNION ALL
    SELECT 'activity_dates', count(*), count(*) FILTER (ends_at < starts_at)
    FROM (SELECT DISTINCT * FROM activities)
)
SELECT *, violations = 0 AS applied FROM counted
