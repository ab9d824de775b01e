SELECT student_id, first_name, last_name, degree_id, degree_name
FROM students LEFT JOIN degrees USING (degree_id)
