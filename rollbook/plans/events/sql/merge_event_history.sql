-- uses: timeline
WITH stored AS (
    SELECT change_id, true AS was_stored,
        lead(valid_from) OVER (PARTITION BY event_id ORDER BY valid_from, change_id) AS stored_to
    FROM timeline WHERE load_no < (SELECT max(load_no) FROM event_changes)
)
SELECT change_id, event_id, CASE
    WHEN was_stored IS NULL THEN 'added' WHEN stored_to IS NULL THEN 'closed' ELSE 'shortened'
END AS effect, valid_from, valid_to
FROM timeline LEFT JOIN stored USING (change_id)
WHERE op <> 'delete' AND (was_stored IS NULL OR stored_to IS DISTINCT FROM valid_to)
