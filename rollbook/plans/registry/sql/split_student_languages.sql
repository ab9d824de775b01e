SELECT student_id, first(entry.language ORDER BY place) AS language,
    first(entry.level ORDER BY place) AS level, count(*) AS mentions
FROM (
    SELECT student_id, unnest(languages) AS entry, generate_subscripts(languages, 1) AS place
    FROM students
)
WHERE length(rtrim(entry.language, ' ')) <= 40 AND length(rtrim(entry.level, ' ')) <= 20
GROUP BY student_id, lower(rtrim(entry.language, ' '))
