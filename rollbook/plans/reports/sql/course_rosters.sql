SELECT course_id, term, student_id, first_name || ' ' || last_name AS full_name,
    row_number() OVER (
        PARTITION BY course_id, term ORDER BY lower(rtrim(last_name, ' ')) NULLS FIRST,
            lower(rtrim(first_name, ' ')) NULLS FIRST, student_id
    ) AS seat,
    count(*) OVER (PARTITION BY course_id, term) AS class_size
FROM (SELECT DISTINCT course_id, upper(rtrim(term, ' ')) AS term, student_id FROM enrolments)
JOIN students USING (student_id) WHERE active
