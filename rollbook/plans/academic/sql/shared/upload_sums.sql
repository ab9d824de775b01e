-- Each upload's scores for one sheet, beside what lower loads gave that sheet.
-- uses: scores
SELECT *, (
    SELECT coalesce(sum(score), 0) FROM scores s
    WHERE s.sheet_id = u.sheet_id AND s.load_no < u.load_no
)::DECIMAL(14, 2) AS stored_sum
FROM (
    SELECT load_no, batch_id, sheet_id,
        sum(score)::DECIMAL(14, 2) AS batch_sum, max(score) AS top_score
    FROM scores WHERE sheet_id IS NOT NULL GROUP BY ALL
) u
