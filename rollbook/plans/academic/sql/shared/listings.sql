-- Each listing of a stored course once.
SELECT DISTINCT course_id, l.degree_id, credits, credits_needed
FROM course_degrees l JOIN courses USING (course_id)
