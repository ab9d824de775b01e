-- The type and origin in each valid payload.
-- uses: parsed_changes
SELECT change_id, event_id,
    if(json_type(body, '$.tipo') IN ('OBJECT', 'ARRAY'), NULL, body ->> '$.tipo') AS tipo,
    if(json_type(body, '$.origen') IN ('OBJECT', 'ARRAY'), NULL, body ->> '$.origen') AS origen
FROM (SELECT *, CASE WHEN is_json THEN payload END AS body FROM parsed_changes) WHERE is_json
