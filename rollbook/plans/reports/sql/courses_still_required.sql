-- uses: inbox
-- uses: walks
WITH steps AS (
    SELECT request_id, reached, depth, total, circles, depth > 0 AND EXISTS (
        SELECT 1 FROM approvals a
        WHERE a.passed AND a.student_id = r.student_id AND a.course_id = reached
    ) AS halts
    FROM inbox r JOIN walks USING (course_id) WHERE action = 'enrol' AND student_id IS NOT NULL
),
taken AS (FROM steps QUALIFY NOT bool_or(halts) OVER (PARTITION BY request_id ORDER BY depth))
SELECT request_id, if(circles, NULL, depth) AS courses_left,
    if(circles, NULL, total) AS credits_left,
    if(circles OR depth = 0, NULL, reached) AS take_first, circles AS endless
FROM taken QUALIFY depth = max(depth) OVER (PARTITION BY request_id)
