-- uses: financial_values
SELECT customer_id, snapshot_date,
       max(annual_income) FILTER (isfinite(annual_income)) AS annual_income,
       max(outstanding_debt) FILTER (isfinite(outstanding_debt)) AS outstanding_debt,
       max(credit_utilization_ratio) FILTER (isfinite(credit_utilization_ratio)) AS credit_utilization_ratio
FROM financial_values
WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY ALL
