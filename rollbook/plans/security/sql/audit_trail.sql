-- uses: audited
SELECT record_id, event_at, event_day, action, database_name, principal, grantee, schema_name,
    object_name
FROM audited
