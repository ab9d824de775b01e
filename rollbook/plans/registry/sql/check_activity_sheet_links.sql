SELECT DISTINCT activity_id,
    CASE WHEN s.sheet_id IS NULL THEN 'no_sheet' ELSE 'other_enrolment' END AS problem,
    s.enrolment_id AS sheet_enrolment_id,
    (SELECT min(sheet_id) FROM grade_sheets WHERE enrolment_id = a.enrolment_id)
        AS suggested_sheet_id
FROM activities a LEFT JOIN grade_sheets s ON s.sheet_id = a.sheet_id
WHERE s.sheet_id IS NULL OR s.enrolment_id <> a.enrolment_id
