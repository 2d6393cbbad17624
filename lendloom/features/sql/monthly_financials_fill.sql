-- uses: financial_states
WITH calendar AS (
    SELECT customer_id, unnest(generate_series(
        date_trunc('month', min(snapshot_date)), date_trunc('month', max(snapshot_date)), INTERVAL 1 MONTH
    ))::DATE AS snapshot_month
    FROM financial_states GROUP BY customer_id
)
SELECT customer_id, snapshot_month, max(snapshot_date) >= snapshot_month AS observed,
       arg_max(annual_income, snapshot_date) AS annual_income,
       arg_max(outstanding_debt, snapshot_date) AS outstanding_debt,
       arg_max(credit_utilization_ratio, snapshot_date) AS credit_utilization_ratio
FROM calendar JOIN financial_states USING (customer_id)
WHERE snapshot_date <= last_day(snapshot_month)
GROUP BY customer_id, snapshot_month
