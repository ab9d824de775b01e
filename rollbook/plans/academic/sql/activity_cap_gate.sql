-- uses: upload_sums
SELECT load_no, batch_id, sheet_id, stored_sum, top_score,
    (stored_sum + top_score - 100)::DECIMAL(14, 2) AS excess
FROM upload_sums WHERE stored_sum + top_score > 100
