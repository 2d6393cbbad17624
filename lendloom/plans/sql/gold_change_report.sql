-- uses: gold_frozen_statistics
-- uses: corrected_gold
WITH compared AS (
    SELECT customer_id, snapshot_date, column_name,
           max(v) FILTER (NOT is_new) AS old_value, max(v) FILTER (is_new) AS new_value
    FROM (SELECT *, false AS is_new FROM gold_frozen_statistics UNION ALL SELECT *, true FROM corrected_gold)
    UNPIVOT (v FOR column_name IN (debt_to_income, loan_to_income, high_utilization, COLUMNS('_idx$')))
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM compared
WHERE CASE WHEN isfinite(old_value) AND isfinite(new_value)
           THEN abs(old_value - new_value) > 1e-9 * greatest(abs(old_value), abs(new_value))
           ELSE old_value IS DISTINCT FROM new_value END
