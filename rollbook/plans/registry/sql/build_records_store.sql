WITH degree_faults AS (
    SELECT degree_id AS row_id, lower(rtrim(degree_name, ' ')) AS unique_key,
        CASE WHEN length(rtrim(degree_name, ' ')) > 80 THEN 'length' END AS fault
    FROM degrees
),
degree_rows AS (
    SELECT row_id, coalesce(fault, CASE
        WHEN row_id > min(row_id) OVER (PARTITION BY unique_key, fault) THEN 'duplicate'
    END) AS reason FROM degree_faults
),
parent_faults AS (
    SELECT 'students' AS table_name, student_id AS row_id, lower(rtrim(email, ' ')) AS unique_key,
        CASE
            WHEN first_name IS NULL OR last_name IS NULL OR age IS NULL OR active IS NULL
                THEN 'null'
            WHEN length(rtrim(first_name, ' ')) > 60 OR length(rtrim(last_name, ' ')) > 60
                OR length(rtrim(email, ' ')) > 120 THEN 'length'
            WHEN age NOT BETWEEN 16 AND 255 THEN 'check'
            WHEN degree_id IS NOT NULL
                AND degree_id NOT IN (SELECT row_id FROM degree_rows WHERE reason IS NULL)
                THEN 'parent'
        END AS fault
    FROM students
    UNION ALL
    SELECT 'courses', course_id, lower(rtrim(course_name, ' ')), CASE
        WHEN course_name IS NULL OR credits IS NULL THEN 'null'
        WHEN length(rtrim(course_name, ' ')) > 100 THEN 'length'
        WHEN credits NOT BETWEEN 1 AND 10 THEN 'check'
    END
    FROM courses
),
parent_rows AS (
    SELECT table_name, row_id, coalesce(fault, CASE
        WHEN row_id > min(row_id) OVER (PARTITION BY table_name, unique_key, fault) THEN 'duplicate'
    END) AS reason FROM parent_faults
),
loaded AS (SELECT * FROM parent_rows WHERE reason IS NULL),
enrolment_faults AS (
    SELECT enrolment_id AS row_id, (student_id, course_id, upper(rtrim(term, ' '))) AS unique_key,
        CASE
            WHEN NOT regexp_full_match(upper(rtrim(term, ' ')), '[12][0-9]S[12]') THEN 'check'
            WHEN student_id NOT IN (SELECT row_id FROM loaded WHERE table_name = 'students')
                OR course_id NOT IN (SELECT row_id FROM loaded WHERE table_name = 'courses')
                THEN 'parent'
        END AS fault
    FROM enrolments
)
SELECT * FROM parent_rows
UNION ALL
SELECT 'degrees', * FROM degree_rows
UNION ALL
SELECT 'enrolments', row_id, coalesce(fault, CASE
    WHEN row_id > min(row_id) OVER (PARTITION BY unique_key, fault) THEN 'duplicate'
END) FROM enrolment_faults
