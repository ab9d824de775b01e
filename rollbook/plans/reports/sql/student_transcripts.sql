-- uses: pair_approvals
SELECT student_id, course_id, course_name, credits, count(DISTINCT code) AS attempts,
    min(code) AS first_term, max(code) AS last_term,
    max(grade) FILTER (grade BETWEEN 0 AND 100) AS best_grade, passed IS TRUE AS passed, passed_at
FROM (SELECT *, upper(rtrim(term, ' ')) AS code FROM enrolments)
JOIN students USING (student_id) JOIN courses USING (course_id)
LEFT JOIN grade_sheets USING (enrolment_id) LEFT JOIN pair_approvals USING (student_id, course_id)
WHERE regexp_full_match(code, '[12][0-9]S[12]') GROUP BY ALL
