SELECT * FROM enrolments e WHERE NOT EXISTS (
    SELECT 1 FROM change_requests r
    WHERE action = 'withdraw' AND r.student_id = e.student_id AND r.course_id = e.course_id
        AND lower(rtrim(r.term, ' ')) = lower(rtrim(e.term, ' '))
)
