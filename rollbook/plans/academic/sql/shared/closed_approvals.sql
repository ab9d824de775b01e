-- Every approval, and whether a close would flip it.
-- uses: tallied
SELECT *, NOT passed AND EXISTS (
    SELECT 1 FROM tallied JOIN enrolments e USING (enrolment_id)
    WHERE touched AND points >= 61 AND e.student_id = a.student_id AND e.course_id = a.course_id
) AS flipped
FROM approvals a
