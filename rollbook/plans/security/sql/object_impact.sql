-- uses: objects
-- uses: dependencies
WITH RECURSIVE walks (database_name, table_name, dependent, hops) AS (
    SELECT database_name, full_name, full_name, 0 FROM objects WHERE object_type = 'U'
    UNION
    SELECT w.database_name, table_name, full_name, hops + 1
    FROM walks w JOIN dependencies d ON d.database_name = w.database_name AND needs = dependent
    WHERE hops < longest
)
SELECT database_name, table_name, dependent, min(hops) AS hops
FROM walks WHERE table_name <> dependent GROUP BY ALL
