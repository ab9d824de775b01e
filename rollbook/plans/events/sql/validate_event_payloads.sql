-- uses: parsed_changes
SELECT change_id, is_json, CASE WHEN is_json THEN if(opener = '{', 'object', 'array') END AS kind
FROM parsed_changes
