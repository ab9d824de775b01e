WITH judged AS (
    SELECT 'course_degrees' AS table_name, CASE
        WHEN row_number() OVER (PARTITION BY course_id, degree_id) > 1 THEN 'repeat'
        WHEN course_id NOT IN (SELECT course_id FROM courses)
            OR degree_id NOT IN (SELECT degree_id FROM degrees) THEN 'parent'
    END AS fault
    FROM course_degrees
    UNION ALL
    SELECT 'approvals', CASE
        WHEN course_id NOT IN (SELECT course_id FROM courses)
            OR student_id NOT IN (SELECT student_id FROM students) THEN 'parent'
    END
    FROM approvals
    UNION ALL
    SELECT 'credit_ledger', CASE
        WHEN degree_id NOT IN (SELECT degree_id FROM degrees)
            OR student_id NOT IN (SELECT student_id FROM students) THEN 'parent'
    END
    FROM credit_ledger
    UNION ALL
    SELECT 'grade_sheets', CASE
        WHEN grade NOT BETWEEN 0 AND 100 THEN 'check'
        WHEN enrolment_id NOT IN (SELECT enrolment_id FROM enrolments) THEN 'parent'
    END
    FROM grade_sheets
    UNION ALL
    SELECT 'activities', CASE
        WHEN row_number() OVER (PARTITION BY activity_id) > 1 THEN 'repeat'
        WHEN activity_name IS NULL OR starts_at IS NULL OR enrolment_id IS NULL
            OR sheet_id IS NULL THEN 'null'
        WHEN length(rtrim(activity_name, ' ')) > 50
            OR length(rtrim(description, ' ')) > 150 THEN 'length'
        WHEN ends_at < starts_at THEN 'check'
        WHEN enrolment_id NOT IN (SELECT enrolment_id FROM enrolments) THEN 'parent'
    END
    FROM activities
)
SELECT table_name, coalesce(fault, 'loaded') AS outcome, count(*) AS row_count
FROM judged GROUP BY ALL
