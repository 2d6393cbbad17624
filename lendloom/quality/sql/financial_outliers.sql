-- uses: financial_values
WITH cells AS (
    SELECT customer_id, snapshot_date, column_name, outlier_value
    FROM financial_values UNPIVOT (outlier_value FOR column_name IN (COLUMNS(* EXCLUDE (
        customer_id, snapshot_date, type_of_loan, credit_mix, payment_of_min_amount, payment_behaviour))))
    WHERE isfinite(outlier_value)
), quartiles AS (
    SELECT column_name, quantile_disc(outlier_value, 0.25) AS q1, quantile_disc(outlier_value, 0.75) AS q3
    FROM cells GROUP BY ALL
)
SELECT cells.*, q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM cells JOIN quartiles USING (column_name)
WHERE outlier_value < low_fence - 1e-9 OR outlier_value > high_fence + 1e-9
