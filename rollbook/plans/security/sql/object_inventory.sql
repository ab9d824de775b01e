-- uses: objects
SELECT database_name, schema_name, object_type, count(*) AS total, row_number() OVER (
    PARTITION BY database_name ORDER BY schema_name, object_type NULLS FIRST
) AS position
FROM objects GROUP BY database_name, schema_name, object_type
