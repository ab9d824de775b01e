-- uses: audited
SELECT database_name, event_day,
    count(*) FILTER (action_group LIKE 'DATABASE%') AS permission_changes,
    count(*) FILTER (action_group LIKE 'FAILED%') AS failed_logins
FROM audited GROUP BY ALL
