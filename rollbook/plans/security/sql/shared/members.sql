-- Each role's members at any depth.
-- uses: folded_log
WITH RECURSIVE direct AS (
    SELECT database_name, role_name, grantee AS member,
        count(*) OVER (PARTITION BY database_name) AS longest
    FROM folded_log
    WHERE action IN ('ADD_MEMBER', 'DROP_MEMBER') AND role_name IS NOT NULL AND grantee IS NOT NULL
    GROUP BY database_name, role_name, grantee HAVING arg_max(action, record_id) = 'ADD_MEMBER'
),
walks AS (
    SELECT database_name, role_name, member, 1 AS hops FROM direct
    UNION
    SELECT w.database_name, w.role_name, d.member, hops + 1
    FROM walks w JOIN direct d ON d.database_name = w.database_name AND d.role_name = w.member
    WHERE hops < longest
)
SELECT database_name, role_name, member, min(hops) AS hops
FROM walks WHERE role_name <> member GROUP BY ALL
