WITH statements AS (
    SELECT student_id, course_id, term, NULL AS load_no, NULL AS request_id, 'enrol' AS action
    FROM enrolments
    UNION ALL
    SELECT student_id, course_id, term, load_no, request_id, action FROM change_requests
    WHERE action IN ('enrol', 'withdraw')
        AND student_id IS NOT NULL AND course_id IS NOT NULL AND term IS NOT NULL
),
standing AS (
    FROM statements QUALIFY row_number() OVER (
        PARTITION BY student_id, course_id, lower(rtrim(term, ' '))
        ORDER BY load_no DESC NULLS LAST, request_id DESC
    ) = 1
)
SELECT course_id, count(*) AS total FROM standing WHERE action = 'enrol' GROUP BY course_id
