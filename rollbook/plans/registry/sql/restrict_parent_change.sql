-- uses: inbox
WITH listed AS (SELECT DISTINCT * FROM course_degrees),
followers AS (
    SELECT student_id, course_id FROM grade_sheets JOIN enrolments USING (enrolment_id)
    UNION ALL
    SELECT student_id, course_id
    FROM (SELECT DISTINCT * FROM activities) JOIN enrolments USING (enrolment_id)
),
concerned (action, target, role) AS (
    SELECT 'delete_student', student_id, 'target' FROM students
    UNION ALL SELECT 'delete_student', student_id, 'cascaded' FROM enrolments
    UNION ALL SELECT 'delete_student', student_id, 'blocker' FROM approvals
    UNION ALL SELECT 'delete_student', student_id, 'blocker' FROM credit_ledger
    UNION ALL SELECT 'delete_student', student_id, 'blocker' FROM followers
    UNION ALL SELECT 'delete_course', course_id, 'target' FROM courses
    UNION ALL SELECT 'delete_course', course_id, 'cascaded' FROM enrolments
    UNION ALL SELECT 'delete_course', course_id, 'blocker' FROM approvals
    UNION ALL SELECT 'delete_course', course_id, 'blocker' FROM listed
    UNION ALL SELECT 'delete_course', course_id, 'blocker' FROM followers
    UNION ALL
    SELECT 'delete_course', required_course_id, 'blocker' FROM courses
    WHERE required_course_id <> course_id
    UNION ALL SELECT 'delete_degree', degree_id, 'target' FROM degrees
    UNION ALL SELECT 'delete_degree', degree_id, 'blocker' FROM students
    UNION ALL SELECT 'delete_degree', degree_id, 'blocker' FROM courses
    UNION ALL SELECT 'delete_degree', degree_id, 'blocker' FROM listed
    UNION ALL SELECT 'delete_degree', degree_id, 'blocker' FROM credit_ledger
),
stored AS (
    SELECT action, target, count(*) FILTER (role = 'cascaded') AS cascading,
        count(*) FILTER (role = 'blocker') AS blocking
    FROM concerned GROUP BY action, target HAVING bool_or(role = 'target')
),
requests AS (
    SELECT request_id, action, CASE action
        WHEN 'delete_student' THEN student_id WHEN 'delete_course' THEN course_id ELSE degree_id
    END AS target
    FROM inbox WHERE action IN ('delete_student', 'delete_course', 'delete_degree')
)
SELECT request_id, action,
    CASE WHEN blocking > 0 THEN 'refused' WHEN blocking = 0 THEN 'allowed' ELSE 'missing' END
        AS outcome,
    coalesce(cascading, 0) AS cascaded, coalesce(blocking, 0) AS blockers
FROM requests LEFT JOIN stored USING (action, target)
