-- uses: pair_approvals
SELECT enrolment_id, e.student_id, e.course_id, required_course_id,
    if(approval_id IS NULL, 'never_taken', 'pending') AS status
FROM enrolments e JOIN courses c ON c.course_id = e.course_id
LEFT JOIN pair_approvals a ON a.student_id = e.student_id AND a.course_id = required_course_id
WHERE required_course_id <> e.course_id AND passed IS NOT TRUE
