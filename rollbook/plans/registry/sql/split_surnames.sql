SELECT student_id, words[1] AS paternal, nullif(array_to_string(words[2:], ' '), '') AS maternal,
    upper(first_name || ' ' || last_name) AS display_name
FROM (SELECT *, regexp_extract_all(last_name, '[^ ]+') AS words FROM students)
