-- The versions in force at the start of June 2024.
-- uses: timeline
SELECT event_id, change_id, payload, valid_from FROM timeline
WHERE valid_from <= TIMESTAMP '2024-06-01'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY valid_from DESC, change_id DESC) = 1
    AND op <> 'delete'
