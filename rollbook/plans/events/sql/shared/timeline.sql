-- Each valid change with the time of the event's next one.
-- uses: parsed_changes
SELECT change_id, event_id, op, load_no, payload, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY event_id ORDER BY changed_at, change_id) AS valid_to
FROM parsed_changes WHERE op = 'delete' OR op IN ('insert', 'update') AND is_json
