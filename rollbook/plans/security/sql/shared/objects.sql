-- Each object as it was last created.
-- uses: folded_log
SELECT database_name, schema_name, object_name, object_type, refers_to,
    schema_name || '.' || object_name AS full_name
FROM folded_log WHERE action = 'CREATE' AND schema_name IS NOT NULL AND object_name IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY database_name, schema_name, object_name)
