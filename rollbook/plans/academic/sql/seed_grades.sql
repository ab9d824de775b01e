SELECT enrolment_id,
    (SELECT coalesce(max(sheet_id), 0) FROM grade_sheets)
        + row_number() OVER (ORDER BY enrolment_id) AS sheet_id,
    0::SMALLINT AS grade
FROM enrolments ANTI JOIN grade_sheets USING (enrolment_id)
