-- Each enrolment request with the first fault that the stored tables show in it.
-- uses: inbox
SELECT request_id, load_no, batch_id, student_id, course_id, code, CASE
    WHEN student_id IS NULL OR course_id IS NULL OR code IS NULL THEN 'null'
    WHEN NOT regexp_full_match(code, '[12][0-9]S[12]') THEN 'term'
    WHEN student_id NOT IN (SELECT student_id FROM students) THEN 'student'
    WHEN course_id NOT IN (SELECT course_id FROM courses) THEN 'course'
    WHEN EXISTS (
        SELECT 1 FROM enrolments e
        WHERE e.student_id = r.student_id AND e.course_id = r.course_id
            AND upper(rtrim(e.term, ' ')) = r.code
    ) THEN 'enrolled'
    WHEN EXISTS (
        SELECT 1 FROM credit_ledger l, courses c
        WHERE l.student_id = r.student_id AND c.course_id = r.course_id
            AND l.total_credits < c.credits_needed
    ) THEN 'credits'
END AS fault
FROM (SELECT *, upper(rtrim(term, ' ')) AS code FROM inbox WHERE action = 'enrol') r
