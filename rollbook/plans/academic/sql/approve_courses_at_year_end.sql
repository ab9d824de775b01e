-- uses: closed_approvals
SELECT approval_id, student_id, course_id, passed OR flipped AS passed,
    CASE WHEN flipped THEN TIMESTAMP '2024-07-01' ELSE passed_at END AS passed_at, flipped
FROM closed_approvals
