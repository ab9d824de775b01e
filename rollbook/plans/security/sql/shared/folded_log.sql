-- Each log record once, with its names in the form in which they are compared.
SELECT DISTINCT * REPLACE (
    lower(rtrim(principal, ' ')) AS principal,
    lower(rtrim(grantee, ' ')) AS grantee,
    lower(rtrim(role_name, ' ')) AS role_name,
    lower(rtrim(schema_name, ' ')) AS schema_name,
    lower(rtrim(object_name, ' ')) AS object_name,
    [lower(rtrim(entry, ' ')) FOR entry IN refers_to] AS refers_to
) FROM audit_log
