WITH moves AS (
    SELECT enrolment_id,
        min(enrolment_id) OVER (PARTITION BY student_id, course_id, lower(rtrim(term, ' '))) AS kept
    FROM enrolments QUALIFY enrolment_id > kept),
referring AS (
    SELECT 'enrolments' AS table_name, enrolment_id AS row_id, enrolment_id FROM enrolments
    UNION SELECT 'grade_sheets', sheet_id, enrolment_id FROM grade_sheets
    UNION SELECT 'activities', activity_id, enrolment_id FROM activities)
SELECT table_name, row_id, enrolment_id AS old_enrolment_id, kept AS kept_enrolment_id
FROM referring JOIN moves USING (enrolment_id)
