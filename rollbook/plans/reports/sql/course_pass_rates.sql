-- uses: tallied
SELECT course_id, upper(rtrim(term, ' ')) AS term, count(*) AS sheets, count(points) AS scored,
    count(*) FILTER (points >= 61) AS passing, count(*) FILTER (points > 100) AS capped,
    avg(least(points, 100)) FILTER (points IS NOT NULL) AS mean_grade,
    avg((points >= 61)::INT) AS pass_rate
FROM tallied JOIN enrolments USING (enrolment_id) GROUP BY 1, 2
