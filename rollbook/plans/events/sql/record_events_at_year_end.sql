-- uses: parsed_changes
SELECT change_id, payload,
    CASE WHEN payload IS NULL THEN 'null' WHEN NOT is_json THEN 'json' END AS reason,
    CASE WHEN is_json THEN (SELECT max(event_id) FROM event_changes)
        + row_number() OVER (PARTITION BY is_json ORDER BY load_no, change_id) END AS event_id,
    CASE WHEN is_json THEN TIMESTAMP '2024-07-01' END AS valid_from,
    CASE WHEN is_json THEN '9999-12-31 23:59:59.999999' END AS valid_to
FROM parsed_changes WHERE op = 'insert'
