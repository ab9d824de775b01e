-- uses: upload_sums
SELECT load_no, batch_id, sheet_id, stored_sum, batch_sum,
    stored_sum + top_score <= 100 AS missed_by_row_rule
FROM upload_sums WHERE stored_sum + batch_sum > 100
