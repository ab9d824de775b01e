-- Each name that an object refers to. No chain is longer than its database has objects.
-- uses: objects
SELECT database_name, full_name, object_type, longest, unnest(refers_to) AS needs
FROM (SELECT *, count(*) OVER (PARTITION BY database_name) AS longest FROM objects)
