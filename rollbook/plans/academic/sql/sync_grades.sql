-- uses: tallied
SELECT sheet_id, points,
    (CASE WHEN touched THEN least(points, 100) ELSE grade END)::SMALLINT AS grade, touched
FROM tallied
