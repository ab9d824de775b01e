-- Every grade sheet with its points, and whether a close would touch it.
-- uses: scores
SELECT *, points IS NOT NULL AND min(points) OVER () >= 0 AS touched
FROM grade_sheets
LEFT JOIN (
    SELECT sheet_id, sum(trunc(score))::BIGINT AS points, sum(score)::DECIMAL(14, 2) AS exact_points
    FROM scores GROUP BY sheet_id
) USING (sheet_id)
