-- uses: timeline
-- uses: past_versions
SELECT event_id, CASE
    WHEN present.payload IS NULL THEN 'insert' WHEN past.payload IS NULL THEN 'delete' ELSE 'update'
END AS repair, past.payload AS past_payload, present.payload AS present_payload
FROM past_versions past
FULL JOIN (FROM timeline WHERE valid_to IS NULL AND op <> 'delete') present USING (event_id)
WHERE past.payload IS DISTINCT FROM present.payload
