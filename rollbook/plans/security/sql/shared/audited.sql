-- Each audited record once, with its time if that can be read.
SELECT DISTINCT *, event_at::DATE AS event_day FROM (
    SELECT *, CASE
        WHEN event_time NOT LIKE '0000%' AND regexp_full_match(
            event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,7})?'
        ) THEN try_cast(left(event_time, 26) AS TIMESTAMP)
    END AS event_at
    FROM audit_log WHERE action_group IN (
        'DATABASE_OBJECT_PERMISSION_CHANGE_GROUP', 'FAILED_DATABASE_AUTHENTICATION_GROUP'
    )
)
