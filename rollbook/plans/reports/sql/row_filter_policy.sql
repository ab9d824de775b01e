SELECT course_id, count(*) AS enrolments_off, count(*) FILTER (active) AS enrolments_on,
    count(DISTINCT student_id) FILTER (active) AS students_on
FROM enrolments JOIN students USING (student_id) GROUP BY course_id
