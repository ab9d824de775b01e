SELECT DISTINCT activity_id, sheet_id, score, starts_at, ends_at
FROM activities WHERE ends_at IS NULL OR ends_at >= TIMESTAMP '2024-01-01'
