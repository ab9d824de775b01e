-- uses: folded_log
SELECT record_id, database_name, grantee, action, principal AS set_by,
    lead(record_id) OVER entries AS ended_by_record, lead(action) OVER entries AS ended_by_action,
    lead(principal) OVER entries AS ended_by
FROM folded_log WHERE action IN ('GRANT', 'DENY', 'REVOKE') AND grantee IS NOT NULL
WINDOW entries AS (PARTITION BY database_name, grantee, schema_name, object_name ORDER BY record_id)
QUALIFY action <> 'REVOKE'
