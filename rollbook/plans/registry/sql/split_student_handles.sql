SELECT student_id, entry.twitter, entry.instagram
FROM (SELECT student_id, unnest(handles) AS entry FROM students)
WHERE entry IS NOT NULL
    AND (length(rtrim(entry.twitter, ' ')) > 50) IS NOT TRUE
    AND (length(rtrim(entry.instagram, ' ')) > 50) IS NOT TRUE
