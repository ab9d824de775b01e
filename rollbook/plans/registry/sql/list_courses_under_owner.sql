SELECT course_id, degree_id FROM courses JOIN degrees USING (degree_id)
EXCEPT SELECT course_id, degree_id FROM course_degrees
