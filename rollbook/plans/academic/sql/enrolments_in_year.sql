SELECT course_id, count(*) FILTER (code = '24S1') AS first_half,
    count(*) FILTER (code = '24S2') AS second_half, count(*) AS total
FROM (SELECT *, upper(rtrim(term, ' ')) AS code FROM enrolments)
WHERE code IN ('24S1', '24S2') GROUP BY course_id
