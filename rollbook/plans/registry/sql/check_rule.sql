-- uses: parsed_changes
SELECT 'age' AS rule, 'students' AS table_name, student_id AS row_id FROM students WHERE age < 16
UNION
SELECT 'term', 'enrolments', enrolment_id FROM enrolments
WHERE NOT regexp_full_match(upper(rtrim(term, ' ')), '[12][0-9]S[12]')
UNION SELECT 'credits', 'courses', course_id FROM courses WHERE credits NOT BETWEEN 1 AND 10
UNION SELECT 'prerequisite', 'courses', course_id FROM courses WHERE required_course_id = course_id
UNION SELECT 'grade', 'grade_sheets', sheet_id FROM grade_sheets WHERE grade > 100
UNION SELECT 'dates', 'activities', activity_id FROM activities WHERE ends_at < starts_at
UNION SELECT 'json', 'event_changes', change_id FROM parsed_changes WHERE NOT is_json
