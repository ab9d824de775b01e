-- Each grantee's right to read each object that some standing entry covers.
-- uses: folded_log
-- uses: members
-- uses: objects
WITH standing AS (
    SELECT database_name, grantee AS holder, schema_name AS in_schema,
        CASE WHEN schema_name IS NOT NULL THEN object_name END AS on_object,
        arg_max(action, record_id) AS entry
    FROM folded_log WHERE action IN ('GRANT', 'DENY', 'REVOKE') AND grantee IS NOT NULL
    GROUP BY ALL HAVING entry <> 'REVOKE'
),
heirs (database_name, holder, grantee) AS (
    SELECT database_name, holder, holder FROM standing
    UNION SELECT database_name, role_name, member FROM members
)
SELECT database_name, grantee, schema_name, object_name, bool_or(entry = 'GRANT') AS granted,
    bool_or(entry = 'GRANT') AND NOT bool_or(entry = 'DENY') AS allowed
FROM standing JOIN heirs USING (database_name, holder) JOIN objects USING (database_name)
WHERE coalesce(in_schema = schema_name, true) AND coalesce(on_object = object_name, true)
GROUP BY ALL
