WITH taken AS (
    SELECT student_id, passed, credits, EXISTS (
        SELECT 1 FROM course_degrees l WHERE l.course_id = c.course_id AND l.degree_id = s.degree_id
    ) AS own
    FROM approvals JOIN courses c USING (course_id) JOIN students s USING (student_id)
),
totals AS (
    SELECT student_id, degree_id, count(*) FILTER (own AND passed) AS passed_courses,
        count(*) FILTER (own AND NOT passed) AS pending_courses,
        coalesce(sum(credits) FILTER (own AND passed), 0)::BIGINT AS credits_earned,
        coalesce(sum(credits) FILTER (NOT own AND passed), 0)::BIGINT AS credits_elsewhere
    FROM students JOIN degrees USING (degree_id) LEFT JOIN taken USING (student_id)
    WHERE active GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY degree_id ORDER BY credits_earned DESC) AS standing FROM totals
