SELECT sheet_id, count(score) AS scored, count(activity_id) - count(score) AS unscored,
    coalesce(sum(score), 0)::DECIMAL(14, 2) AS points,
    (100 - coalesce(sum(score), 0))::DECIMAL(14, 2) AS points_left
FROM grade_sheets LEFT JOIN (SELECT DISTINCT * FROM activities) USING (sheet_id) GROUP BY sheet_id
