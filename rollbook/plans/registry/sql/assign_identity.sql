SELECT activity_id, load_no,
    row_number() OVER (ORDER BY load_no, starts_at NULLS FIRST, activity_id) AS new_id
FROM (SELECT DISTINCT * FROM activities)
