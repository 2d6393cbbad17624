-- uses: gold_observed_metrics
-- uses: corrected_gold_metrics
WITH audit AS (
    SELECT column_name, b.row_count AS rows_before, n.row_count AS rows_now,
           (n.null_count + n.nan_count) / nullif(rows_now, 0)
               - (b.null_count + b.nan_count) / nullif(rows_before, 0) AS missing_shift,
           n.zero_count / nullif(rows_now, 0) - b.zero_count / nullif(rows_before, 0) AS zero_shift,
           CASE WHEN rows_before - rows_now > rows_before * 0.05::DOUBLE THEN 'rows_lost'
                WHEN missing_shift > 0.05 THEN 'more_missing'
                WHEN zero_shift > 0.05 THEN 'more_zeros'
                WHEN n.min_value = n.max_value AND b.min_value < b.max_value THEN 'turned_constant'
           END AS finding
    FROM corrected_gold_metrics n JOIN gold_observed_metrics b USING (column_name)
)
SELECT *, 'v00000002' AS version, count(finding) OVER () = 0 AS is_released FROM audit
