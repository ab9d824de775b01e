SELECT approval_id, student_id, course_id, CASE
    WHEN passed_at IS NULL THEN 'undated_pass'
    WHEN NOT passed THEN 'dated_but_pending'
    ELSE 'passed_before_created'
END AS problem
FROM approvals WHERE passed = (passed_at IS NULL) OR passed_at < created_at
