-- uses: objects
SELECT database_name, schema_name, object_name, object_type FROM objects
WHERE list_contains(refers_to, 'academic.enrolments')
    AND database_name IN (SELECT database_name FROM objects WHERE full_name = 'academic.enrolments')
