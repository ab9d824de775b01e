-- uses: listings
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY degree_id) AS listed FROM listings)
SELECT a.degree_id AS degree_a, b.degree_id AS degree_b, count(*) AS shared_courses,
    coalesce(sum(a.credits), 0)::BIGINT AS shared_credits,
    a.listed AS courses_a, b.listed AS courses_b
FROM sized a JOIN sized b ON a.course_id = b.course_id AND a.degree_id < b.degree_id GROUP BY ALL
