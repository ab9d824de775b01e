-- uses: folded_log
-- uses: objects
-- uses: dependencies
-- uses: rights
WITH RECURSIVE walks (database_name, table_name, view_name, kind, hops) AS (
    SELECT database_name, full_name, full_name, object_type, 0 FROM objects WHERE object_type = 'U'
    UNION
    SELECT w.database_name, table_name, full_name, object_type, hops + 1
    FROM walks w JOIN dependencies d ON d.database_name = w.database_name AND needs = view_name
    WHERE hops < longest AND object_type IN ('V', 'SN', 'IF')
),
users AS (
    SELECT database_name, grantee AS user_name, schema_name || '.' || object_name AS full_name,
        allowed
    FROM rights r WHERE NOT EXISTS (
        SELECT 1 FROM folded_log WHERE database_name = r.database_name AND role_name = r.grantee
            AND action IN ('ADD_MEMBER', 'DROP_MEMBER')
    )
)
SELECT database_name, user_name, table_name, view_name, min(hops) AS hops
FROM walks
JOIN (SELECT *, full_name AS table_name FROM users WHERE NOT allowed)
    USING (database_name, table_name)
JOIN (SELECT *, full_name AS view_name FROM users WHERE allowed)
    USING (database_name, user_name, view_name)
WHERE kind = 'V' GROUP BY ALL
