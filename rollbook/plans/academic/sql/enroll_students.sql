-- uses: judged_enrolments
WITH forms AS (
    SELECT *, count(fault) OVER (PARTITION BY batch_id) = 0 AS clean FROM judged_enrolments
),
reasons AS (
    SELECT *, CASE
        WHEN clean AND request_id
            > min(request_id) OVER (PARTITION BY clean, student_id, course_id, code) THEN 'repeat'
        ELSE fault
    END AS reason
    FROM forms
),
verdicts AS (SELECT *, count(reason) OVER (PARTITION BY batch_id) = 0 AS accepted FROM reasons)
SELECT request_id, batch_id, reason, accepted,
    CASE WHEN accepted THEN (SELECT coalesce(max(enrolment_id), 0) FROM enrolments)
        + row_number() OVER (PARTITION BY accepted ORDER BY request_id) END AS enrolment_id,
    accepted AND request_id = min(request_id) OVER (PARTITION BY accepted, student_id, course_id)
        AND NOT EXISTS (
            SELECT 1 FROM approvals a
            WHERE a.student_id = v.student_id AND a.course_id = v.course_id
        ) AS opens_approval
FROM verdicts v
