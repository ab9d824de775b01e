-- uses: inbox
-- uses: listings
WITH entries AS (
    SELECT load_no, request_id, sheet_id, enrolment_id, r.grade, s.grade AS old_grade
    FROM inbox r JOIN grade_sheets s USING (sheet_id)
    WHERE action = 'set_grade' AND r.grade BETWEEN 0 AND 100
),
flips AS (
    SELECT sheet_id, course_id
    FROM entries JOIN enrolments USING (enrolment_id) JOIN approvals USING (student_id, course_id)
    WHERE grade >= 61 AND NOT passed
    QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY load_no, request_id) = 1
),
sheets AS (
    SELECT sheet_id, old_grade, last(grade ORDER BY load_no, request_id) AS new_grade,
        count(*) AS updates
    FROM entries GROUP BY ALL
)
SELECT sheets.*, f.course_id IS NOT NULL AS approves,
    (SELECT coalesce(sum(credits), 0) FROM listings WHERE course_id = f.course_id)::BIGINT
        AS credits_awarded
FROM sheets LEFT JOIN flips f USING (sheet_id)
