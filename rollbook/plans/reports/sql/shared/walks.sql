-- Each course's walk along its prerequisites, step by step, until it ends or repeats a course.
WITH RECURSIVE steps AS (
    SELECT course_id, course_id AS reached, required_course_id AS following, 0 AS depth,
        0::BIGINT AS total, [course_id] AS seen, false AS circles
    FROM courses
    UNION ALL
    SELECT s.course_id, c.course_id, c.required_course_id, depth + 1, total + coalesce(credits, 0),
        list_append(seen, c.course_id), list_contains(seen, c.course_id)
    FROM steps s JOIN courses c ON c.course_id = s.following WHERE NOT circles
)
SELECT * FROM steps
