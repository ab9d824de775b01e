-- uses: timeline
SELECT event_id, change_id, payload, valid_from, closed_versions
FROM (
    SELECT event_id, count(valid_to) FILTER (op <> 'delete') AS closed_versions
    FROM timeline GROUP BY event_id
)
LEFT JOIN (FROM timeline WHERE valid_to IS NULL AND op <> 'delete') USING (event_id)
