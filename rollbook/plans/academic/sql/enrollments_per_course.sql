SELECT course_id, count(*) AS total FROM enrolments GROUP BY course_id
