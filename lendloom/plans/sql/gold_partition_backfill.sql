-- uses: gold_frozen_statistics
-- uses: corrected_gold
SELECT * FROM gold_frozen_statistics WHERE date_trunc('month', snapshot_date) <> DATE '2024-09-01'
UNION ALL
SELECT * FROM corrected_gold WHERE date_trunc('month', snapshot_date) = DATE '2024-09-01'
