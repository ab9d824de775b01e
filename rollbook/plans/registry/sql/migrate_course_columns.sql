SELECT course_id, credits AS credits_ects, (credits NOT BETWEEN 1 AND 10) IS TRUE AS breaks_check,
    course_code, 999 + row_number() OVER (ORDER BY course_id) AS exam_code,
    NULL::SMALLINT AS extra_credits
FROM courses
