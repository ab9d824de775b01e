-- A fresh store is under the base schema. The outer joins keep an empty table's rules listed.
WITH tested (table_name, row_id, tests) AS (
    SELECT 'degrees', degree_id, [
        ('NotNull', 'degree_name', degree_name IS NULL),
        ('MaxLength', 'degree_name', length(rtrim(degree_name, ' ')) > 80),
        ('Unique', 'degree_name', count(*) OVER (PARTITION BY lower(rtrim(degree_name, ' '))) > 1)
    ] FROM (SELECT 1) LEFT JOIN degrees ON true
    UNION ALL
    SELECT 'courses', course_id, [
        ('NotNull', 'course_name', course_name IS NULL),
        ('NotNull', 'credits', credits IS NULL),
        ('MaxLength', 'course_name', length(rtrim(course_name, ' ')) > 100),
        ('InRange', 'credits', credits NOT BETWEEN 0 AND 255),
        ('Check', 'credits', credits NOT BETWEEN 1 AND 10),
        ('Unique', 'course_name', count(*) OVER (PARTITION BY lower(rtrim(course_name, ' '))) > 1)
    ] FROM (SELECT 1) LEFT JOIN courses ON true
    UNION ALL
    SELECT 'students', student_id, [
        ('NotNull', 'first_name', first_name IS NULL),
        ('NotNull', 'last_name', last_name IS NULL),
        ('NotNull', 'age', age IS NULL),
        ('NotNull', 'active', active IS NULL),
        ('MaxLength', 'first_name', length(rtrim(first_name, ' ')) > 60),
        ('MaxLength', 'last_name', length(rtrim(last_name, ' ')) > 60),
        ('MaxLength', 'email', length(rtrim(email, ' ')) > 120),
        ('InRange', 'age', age NOT BETWEEN 0 AND 255),
        ('Check', 'age', age < 16),
        ('Unique', 'email', count(*) OVER (PARTITION BY lower(rtrim(email, ' '))) > 1),
        ('ForeignKey', 'degree_id', degree_id NOT IN (SELECT degree_id FROM degrees))
    ] FROM (SELECT 1) LEFT JOIN students ON true
    UNION ALL
    SELECT 'enrolments', enrolment_id, [
        ('NotNull', 'student_id', student_id IS NULL),
        ('NotNull', 'course_id', course_id IS NULL),
        ('NotNull', 'term', term IS NULL),
        ('Check', 'term', NOT regexp_full_match(term, '[12][0-9][Ss][12] *')),
        ('Unique', 'student_id, course_id, term',
            count(*) OVER (PARTITION BY student_id, course_id, lower(rtrim(term, ' '))) > 1),
        ('ForeignKey', 'student_id', student_id NOT IN (SELECT student_id FROM students)),
        ('ForeignKey', 'course_id', course_id NOT IN (SELECT course_id FROM courses))
    ] FROM (SELECT 1) LEFT JOIN enrolments ON true
)
SELECT table_name, test[1] AS kind, test[2] AS column_names, count(row_id) AS rows_checked,
    count(row_id) FILTER (test[3]) AS violations
FROM (SELECT table_name, row_id, unnest(tests) AS test FROM tested) GROUP BY ALL
