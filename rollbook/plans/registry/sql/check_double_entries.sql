-- uses: scores
SELECT activity_id, min(activity_id) OVER (
    PARTITION BY sheet_id, lower(rtrim(activity_name, ' ')), starts_at, score
) AS first_id, sheet_id, score
FROM scores WHERE sheet_id IS NOT NULL AND activity_name IS NOT NULL AND starts_at IS NOT NULL
QUALIFY activity_id > first_id
